"""Corpus operators against plain versions on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tablewatch.llm import (
    common_lines,
    exact_search,
    graph_search,
    languages,
    licence_scan,
    main_text,
    packing,
    pieces,
    repeated_bytes,
    similar_sets,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, removed string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


def corpus(seed: int) -> list[tuple]:
    """Copies, near copies, shared passages, repeated rows, null and empty texts, null ids."""
    rng = random.Random(seed)
    passage, base = words(rng, 90), words(rng, 120).split(" ")
    texts = [words(rng, rng.randint(1, 200)) for _ in range(25)]
    texts += [f"{words(rng, 20)} {passage} {words(rng, 15)}" for _ in range(6)]
    for _ in range(14):
        near = list(base)
        for _ in range(rng.randint(0, 5)):
            near[rng.randrange(len(near))] = "changed" + str(rng.random())
        texts.append(" ".join(near))
    texts += [texts[0]] * 3 + ["repeat this line again and again. " * 60, "", None, " \n\t ", "one", "ünïcödé " * 80]
    rows = [(i, t, "xx", None, 0, "clash") for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[5], None, None, None, None), (7, "another text under a known id", None, None, None, None)]


@pytest.fixture(scope="module", params=[1, 2])
def docs(request, spark):
    return spark.createDataFrame(corpus(request.param), DOCS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_repeated_bytes_are_those_of_windows_that_start_twice(docs, monkeypatch):
    length = 60
    rows = [bytes(r.text or "", "utf-8") for r in docs.collect()]
    seen = Counter(t[i : i + length] for t in rows for i in range(len(t) - length + 1))
    wanted = []
    for text in rows:
        cut = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                cut[i : i + length] = True
        wanted.append(bytes(b for b, c in zip(text, cut) if not c))
    for spread in (400, 1):
        monkeypatch.setattr(repeated_bytes, "SPREAD", spread)
        found = repeated_bytes.cut_repeats(docs, length).select("text", "kept").collect()
        assert Counter((bytes(r.text or "", "utf-8"), bytes(r.kept)) for r in found) == Counter(zip(rows, wanted))


def shuffle_files(spark) -> set[str]:
    """Shuffle files on the disk of this local session."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return {name for path in disk.getAllFiles().mkString("\n").split("\n") if (name := os.path.basename(path)).startswith("shuffle_")}


def left_since(spark, before: set[str]) -> set[str]:
    """Shuffle files made since then that are not removed within a few seconds."""
    until = time.monotonic() + 10
    while (left := shuffle_files(spark) - before) and time.monotonic() < until:
        time.sleep(0.2)
    return left


def test_the_search_for_repeated_bytes_leaves_no_shuffle_files(docs, spark):
    before = shuffle_files(spark)
    repeated_bytes.cut_repeats(docs, 60)
    assert not left_since(spark, before)


def test_the_search_for_repeated_bytes_works_on_small_parts_at_a_time():
    length, rng = 60, np.random.default_rng(4)
    texts = rng.integers(97, 123, (2500, 400), np.uint8)
    texts[1::2, 100:200] = texts[::2, 100:200]
    texts[::2, [99, 200]], texts[1::2, [99, 200]] = 65, 66
    rows = np.arange(len(texts))
    shard = pa.table(
        {"name": rows // 2, "print": rows, "content": pa.array([x.tobytes() for x in texts], pa.binary()), "spread": rows % 100 < 2}
    )
    batch = pa.RecordBatch.from_arrays([pa.array(rows), pa.array(rows), shard["content"].combine_chunks()], names=["a", "b", "text"])
    tracemalloc.start()
    try:
        solved = repeated_bytes._solve_shard(length, 4)(shard).to_pandas()
        peak_of_shard = tracemalloc.get_traced_memory()[1]
        tracemalloc.reset_peak()
        windows = sum(pa.compute.sum(x["windows"]).as_py() for x in repeated_bytes._find_regions(length)(iter([batch])))
        peak_of_regions = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    found = solved[solved["range"].isna()]
    assert sorted(found["print"]) == rows.tolist() and set(found["low"]) == {100} and set(found["high"]) == {200 - length}
    assert sum(len(x) for x in solved["prints"].dropna()) == 8 * 25 * (2 * 341 - 41)
    assert windows == 341 * len(texts)
    assert max(peak_of_shard, peak_of_regions) < 35_000_000


def test_the_pipeline_cuts_repeated_passages_of_fifty_words(spark):
    rng = random.Random(6)
    passage = words(rng, 58)
    assert 270 < len(passage) < 360
    own = [words(rng, 30) for _ in range(4)]
    rows = [(i, f"{own[i]} {passage} {own[i + 2]}", None, None, 0, None) for i in range(2)]
    found = corpus_pipeline.cut_repeated_passages(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert {r.doc_id: r.text for r in found} == {i: f"{own[i]}{own[i + 2]}" for i in range(2)}


def test_the_whole_pipeline_packs_every_document_it_keeps(spark, tmp_path):
    before = shuffle_files(spark)
    rng = random.Random(9)
    own = [words(rng, 150) for _ in range(12)]
    near = own[0].split(" ")
    near[70] = "changed"
    lines = "\n".join(words(rng, 12) for _ in range(5))
    texts = {i: text for i, text in enumerate(own)} | {20: own[3], 21: " ".join(near), 22: f"{words(rng, 60)}\n{lines}"}
    texts |= {23: f"{words(rng, 60)}\n{lines}\n{words(rng, 40)}", 24: None, 25: "", 26: "12 + 30", 27: words(rng, 5000)}
    rows = [(i, text, "xx", "made up", 0, "clash") for i, text in texts.items()] + [(None, words(rng, 80), None, None, None, None)]
    spark.createDataFrame(rows, DOCS).withColumn("lang_pred", F.lit(1)).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert not left_since(spark, before)
    packed = packed.collect()
    assert {r.doc_id for r in packed} == {*range(12), 22, 23, 27, None}
    places = defaultdict(list)
    for row in packed:
        places[row.sequence_id].append((row.offset, row.length))
    for filled in places.values():
        end = 0
        for offset, length in sorted(filled):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY


def test_suffix_array_and_common_prefixes():
    data = np.frombuffer(b"banana bandana " * 9 + b"xyz", np.uint8)
    text = data.tobytes()
    order = repeated_bytes.suffix_array(data)
    assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])
    here, before, common = repeated_bytes.common_prefixes(data, order, np.array([0]), np.array([len(data)]), 50)
    for i, j, n in zip(here, before, common):
        if j >= 0:
            assert n == min(50, len(os.path.commonprefix([text[i:], text[j:]])))


def test_similar_groups_are_the_components_of_all_linked_pairs(docs):
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    sets = []
    for _, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = defaultdict(list)
    for g, (doc_id, _) in zip(group, rows):
        least[g] += [] if doc_id is None else [doc_id]
    wanted = [(d, len(s), min(least[g], default=None) if s else d) for g, (d, _), s in zip(group, rows, sets)]
    found = [tuple(r) for r in similar_sets.similar_groups(docs).collect()]
    assert Counter(found) == Counter(wanted)
    kept = similar_sets.one_of_each(docs).collect()
    assert len(kept) == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


def test_shingles_leave_a_task_block_by_block(monkeypatch):
    texts = [words(random.Random(i), 300) for i in range(40)]
    batch = pa.record_batch({"text_key": pa.array(range(40), pa.int64()), "text": texts})
    monkeypatch.setattr(similar_sets, "TEXT_BLOCK", 5000)
    sent = list(similar_sets._ask(4, 80)(iter([batch])))
    blocks = [set(part["block"].to_pylist()) for part in sent]
    assert len(blocks) > 5 and all(len(b) == 1 for b in blocks)
    sizes = [np.frombuffer(r["tokens"], np.int64) for part in sent for r in part.to_pylist() if r["kind"] == similar_sets.SIZES]
    assert {row[0] for x in sizes for row in x.reshape(-1, 4 + similar_sets.OUTLINE)} == set(range(40))


def test_documents_without_an_id_stay_unless_a_numbered_one_is_similar(spark):
    rng = random.Random(8)
    own, common, pair = words(rng, 40), words(rng, 40), words(rng, 60)
    rows = [(None, own), (None, common), (4, common), (None, pair), (None, pair + " end")]
    kept = similar_sets.one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 3 and {(None, own), (4, common)} < {tuple(r) for r in kept}


def test_packed_tokens_are_whole_and_gapless(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    found = packing.pack(packing.token_pieces(docs, path, capacity=100), capacity=100).collect()
    texts = Counter((r.doc_id, r.text or "") for r in docs.collect())
    wanted = Counter()
    for (doc_id, text), times in texts.items():
        ids = [*plain.encode(text, add_special_tokens=False).ids, 0]
        first = len(ids) % 100 or 100
        edges = [0, *range(first, len(ids), 100), len(ids)] if len(ids) > 100 else [0, len(ids)]
        for k, (a, b) in enumerate(zip(edges, edges[1:])):
            wanted[doc_id, k, a, np.array(ids[a:b], np.uint32).tobytes()] += times
    assert Counter((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in found) == wanted
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [a for a, _ in places] == [0, *np.cumsum([n for _, n in places])[:-1]]
        assert sum(n for _, n in places) <= 100
    assert len(sequences) <= 1.05 * -(-sum(r.length for r in found) // 100) + 1


def test_pieces_equal_the_models_own(docs):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    own, plain = pieces.PieceVocabulary(path), SentencePieceProcessor(model_file=path)
    odd = ["  two  spaces ", "tab\tline\n", "日本語 ☃ 🙂", "a" * 500, "abc" * 300, "<s> <0x41>"]
    for text in odd + [r.text for r in docs.collect() if r.text]:
        assert np.frombuffer(own.encode(text), np.uint32).tolist() == plain.encode(text)
    path_ids = docs.select("text", pieces.encode(F.col("text"), path).alias("ids"))
    assert path_ids.where(~pieces.decode(F.col("ids"), path).eqNullSafe(F.col("text"))).count() == 0


def test_languages_are_told_apart_and_odd_texts_rejected(spark):
    rng = random.Random(5)
    sounds = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "urg", "eln", "ost"]}
    make = lambda lang, n: " ".join("".join(rng.choices(sounds[lang], k=3)) for _ in range(n))
    rows = [(i, make(lang, rng.randint(3, 80)), lang) for i, lang in enumerate(["aa", "bb"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = languages.fit(docs.where("doc_id % 4 <> 2"), sample=50)
    held = languages.classify(docs.where("doc_id % 4 = 2"), model)
    assert held.where("lang <> lang_pred or not accepted or score > 1").count() == 0
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!",), ("ящик " * 50,)], "text string")
    found = languages.classify(odd, model).collect()
    assert [r.lang_pred for r in found[:3]] == ["und"] * 3 and not any(r.accepted for r in found)
    assert languages.classify(odd, languages.fit(docs.limit(0))).where("accepted").count() == 1


def test_languages_are_learned_without_gathering_texts_on_the_driver(spark):
    docs = spark.range(600).selectExpr("concat('word ', translate(id, '0123456789', 'abcdefghij')) as text", "if(id % 2 = 0, 'aa', 'bb') as lang")
    tracemalloc.start()
    try:
        model = languages.fit(docs)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert model.languages == ["aa", "bb"] and len(model.centroids) == len(model.owner) > 2
    assert peak < 4 * model.centroids.nbytes + 2_000_000


def test_common_lines_go_from_the_later_document(spark):
    rng = random.Random(3)
    block = "\n".join(words(rng, 12) for _ in range(3))
    own = [words(rng, 12) for _ in range(6)]
    notice = "Licensed under a short licence that many documents name here."
    rows = [
        (1, f"{own[0]}\n{block}\n{own[1]}\n{notice}"),
        (2, f"{own[2]}\n{block}\n{own[3]}\n{notice}"),
        (3, f"{own[0]}\n{block}\n{own[1]}\n{notice}"),
        (4, None),
        (5, "short"),
        (6, "short"),
        (None, f"{block}\n{own[4]}"),
    ]
    found = common_lines.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    found = {r.doc_id: (r.text, r.lines_removed) for r in found.collect()}
    assert found[1] == (rows[0][1], 0)
    assert found[2] == (f"{own[2]}\n{own[3]}\n{notice}", 3)
    assert found[3] == ("", 6)
    assert found[4] == (None, 0) and found[5] == found[6] == ("short", 0)
    assert found[None] == (own[4], 3)


def test_common_blocks_of_short_lines_and_of_text_without_spaces_go_too(spark):
    rng = random.Random(4)
    verse = "\n".join(words(rng, rng.randint(1, 4)) for _ in range(15))
    refrain = "\n".join(["la la la", "lo lo"] * 6)
    chinese = "\n".join("".join(chr(rng.randint(0x4E00, 0x9FFF)) for _ in range(15)) for _ in range(2))
    head = "\n".join(words(rng, 9) for _ in range(2))
    tail = words(rng, 5)
    own = [words(rng, 12) for _ in range(9)]
    rows = [(i, f"{own[i]}\n{block}\n{own[i + 1]}") for i, block in enumerate([verse, verse, refrain, refrain, chinese, chinese])]
    rows = [(i, f"{i} {text} {i}") for i, text in rows]
    rows += [(10, f"{head}\nother"), (11, f"{head}\n{tail}"), (12, f"first\n{head}\n{tail}\nlast")]
    rows += [(20, "\n".join(f"{w}\nx{i}" for i, w in enumerate(verse.split("\n"))))]
    found = common_lines.drop_common_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    removed = {r.doc_id: r.lines_removed for r in found}
    assert removed == {0: 0, 1: 15, 2: 0, 3: 12, 4: 0, 5: 2, 10: 0, 11: 0, 12: 3, 20: 0}


def test_patience_matches_keep_the_order_of_both_sides():
    assert common_lines.patience_matches([1, 2, 3, 4, 5, 9], [7, 2, 3, 8, 5, 9]) == [(1, 1), (2, 2), (4, 4), (5, 5)]
    assert common_lines.patience_matches([1, 1, 2], [2, 1, 1]) in ([(2, 0)], [(0, 1), (1, 2)])
    assert common_lines.patience_matches([], [1]) == []


def vector_rows() -> list[tuple]:
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 12)) * rng.uniform(0.5, 2, (300, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000 + i, vectors[7].tolist()) for i in range(40)]
    odd = [None, [], [float("nan")] * 12, [None] * 12, [float("inf")] * 12]
    return rows + [(2000 + i, v) for i, v in enumerate(odd)] + [(None, vectors[9].tolist())]


def best(rows, measure, q):
    own = next(v for i, v in rows if i == q)
    scored = [(-measure(own, v), 2**62 if i is None else i) for i, v in rows if i != q]
    return [(s, i) for s, i in sorted(scored)[:20]]


def test_vector_searches(spark):
    rows = vector_rows()
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = [(i, v) for i, v in rows if v and v[0] is not None and np.isfinite(v).all()]
    whole = [(i, np.floor(64 * np.array(v)).astype(int)) for i, v in usable]
    found = defaultdict(list)
    for r in exact_search.exact_top(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((-r.score, 2**62 if r.vec_id is None else r.vec_id))
    assert len(found) == 17
    assert all(found[q] == best(whole, lambda a, b: int(a @ b), q) for q in found)
    near = defaultdict(set)
    for r in graph_search.nearest(table, F.col("vec_id") % 20 == 0).collect():
        near[r.query_id].add(2**62 if r.vec_id is None else r.vec_id)
    hits = [len(near[q] & {i for _, i in best(usable, np.dot, q)}) / 20 for q in found]
    assert np.mean(hits) >= 0.9


def test_main_text_of_pages_built_in_other_ways():
    model = main_text.MainTextModel(main_text.labelled_pages())
    page = (
        "<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><a href=/>Home</a></nav>"
        "<article><h1>A &amp; B</h1><p>One<br> two \n three<p>Four <a href='/x'>five</a></article>"
        "<div class='comments'><p>I agree with every word of it.</p></div><footer>Imprint"
    )
    assert model.extract(page) == "A & B\nOne two three\nFour five"
    assert model.extract("") == ""
    parents, traits, _, _ = main_text.parse("<div class=x><p>a</div><nav>b</nav>")
    chances = model.marginals(parents, traits)
    weights = Counter()
    for states in range(2 ** (len(parents) - 1)):
        state, weight = [0] + [states >> i & 1 for i in range(len(parents) - 1)], 1.0
        for i in range(1, len(parents)):
            step = model.steps.get(traits[i][0], model.steps[""])
            weight *= step[state[parents[i]]][state[i]] * (model._fit(traits[i]) if state[i] else 1.0)
        weights[-1] += weight
        weights.update({i: weight for i, s in enumerate(state) if s})
    assert chances[1:] == pytest.approx([weights[i] / weights[-1] for i in range(1, len(parents))])


@pytest.mark.parametrize(
    "page",
    [
        "<div role='navigation'><a href=/>Home</a></div><div role='main'>{}</div><div role='contentinfo'><p>Imprint</p></div>",
        "<table><tr><td class='menu'><a href=/>Home</a></td><td>{}</td></tr></table>",
        "<article>{}</article>",
    ],
)
def test_media_and_unknown_elements_stay_in_their_line(page):
    model = main_text.MainTextModel(main_text.labelled_pages())
    text = "<h1>Cats</h1><p>One <picture><img></picture> two <x-mark>three</x-mark></p><p title='a<b'>They sleep all day.</p>"
    assert model.extract(f"<body>{page.format(text)}") == "Cats\nOne two three\nThey sleep all day."


@pytest.mark.parametrize("part", ['<a "', "<a ='", '<a b="<a" ', "<!x", "<div></p>"])
def test_time_grows_with_the_length_of_broken_pages(part):
    model = main_text.MainTextModel(main_text.labelled_pages())
    start = time.process_time()
    model.extract(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 20


@pytest.mark.parametrize(
    "tag",
    ["<svg class='icon' />", "<svg><path d='M0'>", "<button>Menu", "<select><option>One<option>Two", "<object data='x'>"]
    + ["<iframe src='x' />", "<textarea>", "<title/>", "<noscript>", "<template>", "<button>A</button><button>Menu"],
)
def test_text_after_an_element_that_is_not_closed_stays(tag):
    model = main_text.MainTextModel(main_text.labelled_pages())
    article = "<article><h1>Head</h1><p>One <button>Share <svg><svg/></svg></button>two</p><p>Three</p></article>"
    for page in (f"<body>{tag}{article}", f"<body><nav>{tag}</nav>{article}<p><button>Top</button>"):
        assert model.extract(page) == "Head\nOne two\nThree"
    assert model.extract(f"<body><article><p>One</p>{tag}<p>Two</p></article>") == "One\nTwo"


def test_licences_are_found_in_any_layout(spark):
    known = {r.licence: r.text for r in licence_scan.known_licences(spark).where("not is_notice").collect()}
    wrapped = re.sub(r"(.{50,70}) ", r"\1\n  ", known["MIT"].replace("<year> <copyright holders>", "2020 A. Person"))
    rows = [(1, wrapped.upper()), (2, known["ISC"]), (3, "Text\nreleased under the MIT licence"), (4, None), (5, ""), (5, "")]
    found = licence_scan.scan(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.licence, r.notices) for r in found] == [("MIT", []), ("ISC", []), (None, ["MIT"]), *[(None, [])] * 3]


def test_licences_are_found_with_other_titles_and_list_marks(spark):
    known = {r.licence: r.text for r in licence_scan.known_licences(spark).where("not is_notice").collect()}
    cases = []
    for name, titles in (("MIT", ["The MIT License (MIT)", "MIT License"]), ("BSD-3-Clause", ["BSD 3-Clause License", "The 3-Clause BSD License"])):
        body = known[name][known[name].index("Permission" if name == "MIT" else "Redistribution") :]
        bullets = re.sub(r"(?m)^\s*\d\. ", "  * ", body)
        cases += [(name, f"{title}\n\nCopyright (c) 2021, A. Person\n\n{body}") for title in titles]
        cases += [(name, body), (name, f"Copyright 2021 A. Person\n\n{titles[0]}\n{bullets}")]
    cases += [(None, "MIT License"), (None, "MIT License\n"), (None, f"MIT License\n{known['MIT']}\nwith a remark")]
    found = licence_scan.scan(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string"))
    assert [r.licence for r in found.orderBy("doc_id").collect()] == [name for name, _ in cases]


def test_long_licences_are_found_with_old_addresses_and_without_their_appendix(spark):
    texts = licence_scan.known_licences(spark).where("not is_notice").collect()
    known = {name: max((r.text for r in texts if r.licence == name), key=len) for name in {r.licence for r in texts}}
    old = re.sub(r"51 Franklin Street, Fifth Floor, Boston, MA\s+02110-1301", "59 Temple Place, Suite 330, Boston, MA 02111-1307", known["GPL-2.0"])
    assert old != known["GPL-2.0"]
    cases = [*known.items(), ("GPL-2.0", old), ("Apache-2.0", known["Apache-2.0"].split("   APPENDIX")[0])]
    cases += [(None, known["MPL-2.0"] + "\nand an article about it")]
    found = licence_scan.scan(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(cases)], "doc_id long, text string"))
    assert [r.licence for r in found.orderBy("doc_id").collect()] == [name for name, _ in cases]
    assert {"GPL-1.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "GFDL-1.3", "CC0-1.0", "CC-BY-SA-4.0"} < set(known)


def test_empty_tables(none, spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    results = [
        repeated_bytes.cut_repeats(none),
        similar_sets.similar_groups(none),
        similar_sets.one_of_each(none),
        common_lines.drop_common_lines(none),
        packing.pack(packing.token_pieces(none, path)),
        licence_scan.scan(none),
        exact_search.exact_top(empty, F.col("vec_id") % 20 == 0),
        graph_search.nearest(empty, F.col("vec_id") % 20 == 0),
    ]
    assert [r.count() for r in results] == [0] * len(results)

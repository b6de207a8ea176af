"""Find personal data in texts: by its form, and by the words that usually stand around it.

E-mail addresses, IP addresses, card and phone numbers of the usual form are found
by patterns and checks. They are the seeds of a bootstrap: the words around them
become lexical patterns such as ``call me on _``, and what else stands in such places
(an address written ``ann (at) example.org``, a phone number without its plus) is a
candidate. Spark scores the graph of patterns and values in turns: a pattern is as
good as the share of its values known to be of one kind, counted with care where
values are few, and a value is as good as its best pattern. Values that good patterns
point to are marked wherever they occur.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

KINDS = ("email", "ip", "card", "phone")
#: Rounds of scoring, and the score from which a pattern and a value count.
ROUNDS = 3
CONFIDENT = 0.7
#: Deviations by which a share of few values is lowered: nine of nine give 0.7.
CAUTION = 1.96
#: Characters on each side in which the two nearest words are looked for.
CONTEXT = 80

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_BEFORE_AT = re.compile(r"[A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NUMBER = re.compile(r"(?<![0-9A-Za-z])[0-9(](?:[ ()./-]{0,2}[0-9])++(?![0-9A-Za-z])")
_AT_SIGN = re.compile(r"@|[(\[{<] ?at ?[)\]}>]", re.IGNORECASE)
_AROUND_SIGN = re.compile(r"[^\s,;:]")
_DIGIT = re.compile("[0-9]")


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _run_back(text: str, allowed: re.Pattern, end: int, least: int) -> int:
    """Start of the run of allowed characters before ``end``."""
    while end > least and allowed.match(text, end - 1):
        end -= 1
    return end


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, number of the kind, and end of all personal data of the usual form, in order."""
    found, free = [], 0
    for domain in _DOMAIN.finditer(text):
        start = _run_back(text, _BEFORE_AT, domain.start(), free)
        if start < domain.start():
            found.append((start, 0, domain.end()))
            free = domain.end()
    for match in _IP.finditer(text):
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in (part.lstrip("0") for part in match[0].split("."))):
            found.append((match.start(), 1, match.end()))
    for match in _CARD.finditer(text):
        if len(match[0]) >= 12 and 12 <= len(digits := _digits(match[0])) <= 19 and passes_luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in _PHONE.finditer(text):
        if 9 <= len(_digits(match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def _possible_spans(text: str) -> Iterator[tuple[int, int, list[int]]]:
    """Start, end and possible kinds of what may be personal data in another form."""
    for match in _NUMBER.finditer(text):
        digits, parts = len(_digits(match[0])), match[0].count(".")
        kinds = [1] * (parts == 3) + [2] * (12 <= digits <= 19) + [3] * (7 <= digits <= 15)
        if kinds:
            yield match.start(), match.end(), kinds
    free = 0
    for match in _AT_SIGN.finditer(text):
        left, right = match.start(), match.end()
        left -= text[left - 1 : left] == " " and match[0] != "@"
        right += text[right : right + 1] == " " and match[0] != "@"
        start, end = _run_back(text, _AROUND_SIGN, left, free), right
        while end < len(text) and _AROUND_SIGN.match(text, end):
            end += 1
        if start < left and end > right:
            yield start, end, [0]
        free = max(free, end)


def _patterns(text: str, start: int, end: int) -> list[str]:
    """Lexical patterns of a place: the words before it, on both sides, and after it. Digits count as 0."""
    before = _DIGIT.sub("0", text[max(0, start - CONTEXT) : start].lower()).split()[-2:]
    after = _DIGIT.sub("0", text[end : end + CONTEXT].lower()).split()[:2]
    found = [f"{before[-1]} _"] if before else []
    found += [f"{' '.join(before)} _"] if len(before) == 2 else []
    found += [f"{before[-1]} _ {after[0]}"] if before and after else []
    return found + ([f"_ {' '.join(after)}"] if len(after) == 2 else [])


_SPAN = pa.struct([("start", pa.int64()), ("kind", pa.int64()), ("end", pa.int64())])
_PLACE = pa.struct(
    [
        ("value", pa.string()),
        ("known", pa.int64()),
        ("kinds", pa.list_(pa.int64())),
        ("patterns", pa.list_(pa.string())),
        ("start", pa.int64()),
        ("end", pa.int64()),
    ]
)


def _places(text: str, known: list[tuple[int, int, int]]) -> list[tuple]:
    """Known spans and candidates of a text with their value, kinds and patterns."""
    places = [(start, end, kind, [kind]) for start, kind, end in known]
    taken = sorted((start, end) for start, _, end in known)
    at = 0
    for start, end, kinds in sorted(_possible_spans(text)):
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or taken[at][0] >= end:
            places.append((start, end, None, kinds))
    return [
        (text[a:b].lower() if kinds == [0] else _digits(text[a:b]), kind, kinds, _patterns(text, a, b), a, b)
        for a, b, kind, kinds in places
    ]


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 512):
            part = batch.slice(at, 512)
            texts = [text or "" for text in part.column(1).to_pylist()]
            spans = [known_spans(text) for text in texts]
            places = [_places(text, known) for text, known in zip(texts, spans)]
            columns = [part.column(0), pa.array(spans, pa.list_(_SPAN)), pa.array(places, pa.list_(_PLACE))]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "spans", "places"])


def _careful_share(part: str, whole: str) -> F.Column:
    """Lower bound of a share (Wilson's interval)."""
    n, p, z = F.col(whole), F.col(part) / F.col(whole), CAUTION
    spread = z * F.sqrt((p * (1 - p) + z * z / (4 * n)) / n)
    return (p + z * z / (2 * n) - spread) / (1 + z * z / n)


def discover(places: DataFrame) -> DataFrame:
    """Values that good patterns point to, each with its kind and score.

    ``places`` has one row for each place: value, known (its kind, null for
    candidates), kinds (those it may be of) and patterns. Every value counts once
    for a pattern. A value that may be of several kinds gets the best scored one,
    ties to the first.
    """
    edges = places.select("value", "known", "kinds", F.explode("patterns").alias("pattern")).distinct()
    sizes = edges.groupBy("pattern").agg(F.count_distinct("value").alias("size"), F.count("known").alias("seeds"))
    # A pattern needs some known value, and even one with nothing else is only confident from a certain size on.
    sizes = sizes.where((F.col("seeds") > 0) & (F.col("size") >= CONFIDENT / (1 - CONFIDENT) * CAUTION**2)).drop("seeds")
    edges = edges.join(sizes, "pattern").checkpoint()
    known = edges.where("known is not null").select("value", F.col("known").alias("kind")).distinct()
    seeds = known.withColumn("score", F.lit(1.0))
    open_edges = edges.where("known is null").select("pattern", "value", F.explode("kinds").alias("kind")).distinct()
    values = edges.select("pattern", "value", "size").distinct()
    scores = seeds
    for _ in range(ROUNDS):
        sums = values.join(scores, "value").groupBy("pattern", "kind", "size").agg(F.sum("score").alias("good"))
        good = sums.withColumn("score", _careful_share("good", "size")).where(F.col("score") >= CONFIDENT)
        found = open_edges.join(good.select("pattern", "kind", "score"), ["pattern", "kind"])
        found = found.groupBy("value", "kind").agg(F.max("score").alias("score")).join(known, ["value", "kind"], "left_anti")
        scores = seeds.unionByName(found)
    best = F.max_by("kind", F.struct("score", -F.col("kind")))
    return found.groupBy("value").agg(best.alias("kind"), F.max("score").alias("score"))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All personal data in every whole text.

    Returns for each row the id, ``known`` (spans found by their form) and ``spans``
    (these and the discovered ones), both arrays of (start, kind, end) in order.
    Kinds are numbers in ``KINDS``, positions count characters and ends are exclusive.
    A null text is empty and has no spans. Repeated rows are treated alike; null ids
    and other columns don't matter.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    place = "struct<value:string,known:long,kinds:array<long>,patterns:array<string>,start:long,end:long>"
    found = rows.mapInArrow(_find, f"id {kind}, spans array<struct<start:long,kind:long,end:long>>, places array<{place}>")
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()
    places = found.select("row", F.inline("places"))
    candidates = places.where("known is null").select("row", "value", "start", "end", F.explode("kinds").alias("kind"))
    new = candidates.join(discover(places.drop("row", "start", "end")), ["value", "kind"])
    new = new.groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("new"))
    spans = F.when(F.col("new").isNull(), F.col("spans")).otherwise(F.array_sort(F.concat("spans", "new")))
    return found.join(new, "row", "left").select(F.col("id").alias(id_col), F.col("spans").alias("known"), spans.alias("spans"))


def written_spans(spans: str) -> F.Column:
    """A column of spans as ``kind:start:end``, joined by commas."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    one = lambda span: F.concat_ws(":", F.get(names, span["kind"].cast("int")), span["start"], span["end"])
    return F.array_join(F.transform(spans, one), ",")

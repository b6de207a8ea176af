"""Find texts that are a known licence, and lines that name one, by the digest of a canonical form.

The canonical form is lower case, spells variants alike, and leaves out copyright
lines, a title line, punctuation and the amount of white space. Two texts with the same form
have the same digest, so a whole text is looked up with one hash join. Lines are
looked up in the same way, among short notices.
"""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

#: Words that licences spell in several ways, and the one kept.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "organisation": "organization",
    "authorised": "authorized",
    "favour": "favor",
    "sub license": "sublicense",
    "non infringement": "noninfringement",
    "non commercial": "noncommercial",
    "https": "http",
    "1 redistributions": "redistributions",
    "2 redistributions": "redistributions",
    "3 neither the name": "neither the name",
    "copyright holder": "copyright holders",
    "51 franklin st fifth floor": "51 franklin street fifth floor",
    "59 temple place suite 330 boston ma 02111 1307 usa": "51 franklin street fifth floor boston ma 02110 1301 usa",
    "675 mass ave cambridge ma 02139 usa": "51 franklin street fifth floor boston ma 02110 1301 usa",
}
#: What follows this line tells how to apply a licence; many copies leave it out.
TERMS_END = "END OF TERMS AND CONDITIONS"
#: Up to so many known licences are sent to every task.
BROADCAST_ROWS = 10_000
_COPYRIGHT = r"(?m)^[^\p{L}\p{N}(©]*(?:(?:copyright\s*)?(?:\(c\)|©)|copyright\s*(?:<|\[|\d{4})|all rights reserved)[^\n]*$"

#: A first line that only names the licence, as in "The MIT License (MIT)", with a text after it.
_TITLE = r"\A\s*(?:[\p{L}\p{N}.\-\"]+[ \t]+){0,6}licen[cs]e(?:[ \t]*\([^)\n]*\))?[ \t:]*\r?\n"


def canonical(text: Column) -> Column:
    """The canonical form of a text column; empty for null."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    body = F.regexp_replace(F.regexp_replace(lower, _COPYRIGHT, " "), _TITLE, " ")
    words = F.concat(F.lit(" "), F.regexp_replace(body, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for variant, kept in SPELLINGS.items():
        words = F.replace(words, F.lit(f" {variant} "), F.lit(f" {kept} "))
    return F.trim(words)


def digest(text: Column) -> Column:
    """Digest of the canonical form; null for a text without words."""
    form = canonical(text)
    return F.when(form != "", F.sha2(form, 256))


def known_licences(spark: SparkSession) -> DataFrame:
    """The licences and notices that come with the library: licence, text, is_notice.

    A licence has several texts if copies of it are common without its last part.
    """
    folder = files(__package__).joinpath("licences")
    rows = []
    for file in sorted(folder.iterdir(), key=lambda f: f.name):
        content = file.read_text(encoding="utf-8")
        if file.name == "notices.txt":
            rows += [(*line.split("\t", 1), True) for line in content.splitlines()]
        else:
            terms, end, _ = content.partition(TERMS_END)
            rows += [(file.name.removesuffix(".txt"), text, False) for text in sorted({content, terms, terms + end})]
    return spark.createDataFrame(rows, "licence string, text string, is_notice boolean")


def scan(docs: DataFrame, known: DataFrame | None = None, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """Licence of every document: id, licence (null if the whole text is none), notices (licences that lines name).

    ``known`` has the columns licence, text and is_notice; where two licences share
    a digest, the first by name counts. Null and empty texts have no licence.
    Every row of ``docs`` gives one row, repeated ones too.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    known = known.select("is_notice", "licence", digest(F.col("text")).alias("digest")).where("digest is not null")
    known = known.groupBy("is_notice", "digest").agg(F.min("licence").alias("licence"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    whole = known.where("not is_notice").select("digest", "licence")
    if whole.count() <= BROADCAST_ROWS:
        whole = F.broadcast(whole)
    names = known.where("is_notice").agg(F.map_from_entries(F.collect_list(F.struct("digest", "licence"))).alias("names"))
    lines = F.filter(F.split(F.col("text"), "\n"), lambda x: F.lower(x).rlike("licen[cs]e"))
    named = F.array_compact(F.transform(lines, lambda x: F.element_at("names", digest(x))))
    return (
        texts.join(F.broadcast(names))
        .select(
            F.col("id").alias(id_col),
            digest(F.col("text")).alias("_digest"),
            F.coalesce(F.array_sort(F.array_distinct(named)), F.array().cast("array<string>")).alias("notices"),
        )
        .join(whole.withColumnRenamed("digest", "_digest"), "_digest", "left")
        .select(id_col, "licence", "notices")
    )

"""Removal of lines and passages that recur across documents, by a log-template tree.

Every line descends a tree of fixed depth: first by its number of tokens, then by its leading tokens, with numbers masked.
So does each passage in it, the shortest run of whole sentences from any sentence on that is long enough, and a passage is
found wherever it stands in a line. Only leaves that two or more documents reach are looked into. There, lines of equal
wording follow one template, and so do lines that differ in one short field, such as a name. The first place of a template,
by document id and position, stays, so that no wording is lost; the others are dropped.

Leaves and templates are found by partial aggregation and stored. Places meet them in joins that adaptive execution can
split, so a template that a third of all lines follow is not the work of one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.near_duplicates import components
from starforge.session import run_folder

#: Characters of the shortest line and of the shortest passage within a line that can recur.
LEAST_LINE = 10
LEAST_PASSAGE = 40
#: Sentences of a passage at most. Even those of a single letter add up to a passage by then.
MOST_SENTENCES = 14
#: Leading tokens that lines of a leaf have in common.
LEADING = 2
#: Tokens of lines in which a field can vary, and fields that such a line is cut into.
VARIABLE = (8, 24)
FIELDS = 6
#: Numbers that can vary in a text, and characters besides numbers and spaces that it needs for that.
MOST_NUMBERS = 4
LEAST_WORDING = 20

#: What ends a sentence: a mark with a space after it, or a full-width mark. BORDER stands between sentences while they are cut.
ENDS = (". ", "! ", "? ")
WIDE_ENDS = ("。", "！", "？")
BORDER = "\x01"
#: A number, date or time.
NUMBER = "[0-9]+(?:[-:./,][0-9]+)*"
#: Characters of scripts that set no spaces between words.
UNSPACED = r"([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\x{20000}-\x{3ffff}])"


def sentences_of(line: Column) -> Column:
    """The sentences of a line, with the spaces between them. A line that holds the border sign is left whole."""
    cut = line
    for end in ENDS:
        cut = F.replace(cut, F.lit(end), F.lit(f"{end[0]}{BORDER} "))
    wide = cut
    for end in WIDE_ENDS:
        wide = F.replace(wide, F.lit(end), F.lit(f"{end}{BORDER}"))
    cut = F.when(F.octet_length(line) > F.length(line), wide).otherwise(cut)
    return F.when(F.contains(line, F.lit(BORDER)), F.array(line)).otherwise(F.split(cut, BORDER))


def passage(sentences: Column, sentence: Column, i: Column) -> Column:
    """The text of the shortest run of sentences from the i-th on that is long enough, and their number."""
    longer = lambda run, more: F.when(F.length(run.text) >= LEAST_PASSAGE, run).otherwise(F.struct(F.concat(run.text, more).alias("text"), (run.n + 1).alias("n")))
    alone = F.struct(sentence.alias("text"), F.lit(1).alias("n"))
    return F.when(F.length(sentence) >= LEAST_PASSAGE, alone).otherwise(F.aggregate(F.slice(sentences, i + 2, MOST_SENTENCES - 1), alone, longer))


def texts_of(docs: DataFrame, column: str) -> DataFrame:
    """Each line and passage that can recur: its document, line, first sentence, number of sentences and text, and whether its line has numbers.

    A whole line has -1 for its first sentence. A line of one sentence has no passages besides.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.posexplode(F.split(column, "\n")).alias("line", "text"))
    lines = lines.where(F.length(F.trim("text")) >= LEAST_LINE)
    lines = lines.select("*", sentences_of(F.col("text")).alias("sentences"), F.col("text").rlike("[0-9]").alias("numbered"))
    whole = F.array(F.struct(F.col("text").alias("text"), F.lit(1).alias("n")))
    runs = F.transform("sentences", lambda sentence, i: passage(F.col("sentences"), sentence, i))
    found = lines.select("doc_id", "line", "numbered", F.posexplode(F.when(F.size("sentences") > 1, F.concat(whole, runs)).otherwise(whole)).alias("sentence", "run"))
    found = found.select("doc_id", "line", "numbered", (F.col("sentence") - 1).alias("sentence"), "run.n", "run.text")
    return found.withColumn("text", F.trim("text")).where((F.col("sentence") < 0) | (F.length("text") >= LEAST_PASSAGE))


def places(docs: DataFrame, column: str) -> DataFrame:
    """The lines and passages with their leaf in the tree, a hash of their wording, and one of each field that can vary."""
    rows = texts_of(docs, column)
    rows = rows.withColumn("masked", F.when(F.col("numbered"), F.regexp_replace("text", NUMBER, "0")))
    without = lambda text, sign: F.replace(text, F.lit(sign), F.lit(""))
    worded = lambda text: F.length(without(without(text, "0"), " ")) >= LEAST_WORDING
    few = F.length("masked") - F.length(without(F.col("masked"), "0")) <= MOST_NUMBERS
    rows = rows.withColumn("text", F.when(F.col("masked").isNotNull() & few & worded(F.col("masked")), F.col("masked")).otherwise(F.col("text")))
    unspaced = (F.octet_length("text") > F.length("text")) & F.col("text").rlike(UNSPACED)
    rows = rows.withColumn("spaced", F.when(unspaced, F.trim(F.regexp_replace("text", UNSPACED, " $1 "))).otherwise(F.col("text")))
    rows = rows.withColumn("count", F.length("spaced") - F.length(without(F.col("spaced"), " ")) + 1)
    varies = (F.col("sentence") < 0) & F.col("count").between(*VARIABLE) & worded(F.col("text"))
    rows = rows.withColumn("tokens", F.when(varies, F.split("spaced", " ")))
    border = lambda i: F.floor(F.col("count") * i / FIELDS).cast("int")
    fields = F.array(*[F.xxhash64(F.slice("tokens", border(i) + 1, border(i + 1) - border(i))) for i in range(FIELDS)])
    return rows.select(
        "doc_id", "line", "sentence", "n",
        F.xxhash64("count", F.substring_index("spaced", " ", LEADING)).alias("leaf"),
        F.xxhash64("text").alias("wording"),
        F.when(F.col("tokens").isNotNull(), fields).alias("fields"),
    )


def templates_of(fields: Column, wording: Column) -> Column:
    """Hashes of the templates that a line may follow: its wording, and all its fields but one."""
    every = F.get(fields, F.lit(0))
    for i in range(1, FIELDS):
        every = every.bitwiseXOR(F.get(fields, F.lit(i)))
    others = [F.xxhash64(F.lit(i), every.bitwiseXOR(F.get(fields, F.lit(i)))) for i in range(FIELDS)]
    return F.when(fields.isNull(), F.array(wording)).otherwise(F.array(wording, *others))


def near_copies(later: DataFrame, reached: DataFrame) -> DataFrame:
    """doc_id and component of documents most of whose lines and passages stand first in one other document."""
    sizes = reached.groupBy("doc_id").agg(F.count("*").alias("size"))
    shared = later.where("doc_id != first.doc_id").select("doc_id", F.col("first.doc_id").alias("other"), "line", "sentence").distinct()
    shared = shared.groupBy("doc_id", "other").agg(F.count("*").alias("shared"))
    return components(shared.join(sizes, "doc_id").where("2 * shared > size").select(F.col("doc_id").alias("a"), F.col("other").alias("b")))


def recurring_sentences(docs: DataFrame, column: str = "text", keep_near_copies: bool = False) -> DataFrame:
    """doc_id, line and the sorted positions, from 0, of the sentences to drop, for lines that have any; -1 for a whole line."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "line-templates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    reached = stored(places(docs, column), "places")
    several = [F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc")]
    leaves = stored(reached.groupBy("leaf").agg(*several).where("first_doc < last_doc").select("leaf"), "leaves")
    inside = reached.join(leaves, "leaf").select("doc_id", "line", "sentence", "n", "leaf", F.explode(templates_of(F.col("fields"), F.col("wording"))).alias("template"))
    inside = stored(inside, "inside")
    place = F.struct("doc_id", "line", "sentence")
    templates = inside.groupBy("leaf", "template").agg(*several, F.min(place).alias("first")).where("first_doc < last_doc")
    templates = stored(templates.select("leaf", "template", "first"), "templates")
    later = inside.join(templates, ["leaf", "template"]).where(place > F.col("first"))
    if keep_near_copies:
        later = stored(later.select("doc_id", "line", "sentence", "n", "first"), "later")
        found = near_copies(later, reached)
        for side, doc in (("own", "doc_id"), ("other", "first.doc_id")):
            later = later.join(found.select(F.col("doc_id").alias("copy"), F.col("component").alias(side)), F.col(doc) == F.col("copy"), "left").drop("copy")
        later = later.where(F.coalesce("own", "doc_id") != F.coalesce("other", "first.doc_id"))
    sentences = later.select("doc_id", "line", F.explode(F.sequence("sentence", F.col("sentence") + F.col("n") - 1)).alias("sentence"))
    return sentences.groupBy("doc_id", "line").agg(F.array_sort(F.collect_set("sentence")).alias("sentences"))


def spread(items: Column, position, value, missing: Column) -> Column:
    """An array with the value of each item at its position, and `missing` between them. Items are sorted by position."""
    before = lambda i: F.when(i > 0, position(F.get(items, i - 1))).otherwise(-1)
    return F.flatten(F.transform(items, lambda item, i: F.concat(F.array_repeat(missing, position(item) - before(i) - 1), F.array(value(item)))))


def drop_recurring_lines(docs: DataFrame, column: str = "text", keep_near_copies: bool = False) -> DataFrame:
    """The documents without recurring lines and passages, all their columns kept, and n_dropped, the number of lines
    gone or shortened.

    With `keep_near_copies`, documents that share most of their lines keep what only they share, so that they can still be
    recognised as copies. A null or empty text stays as it is, and so does a document with a null id. Rows with equal id
    count as one document.
    """
    dropped = recurring_sentences(docs, column, keep_near_copies)
    whole_line = F.get("sentences", F.lit(0)) == -1
    goes = F.when(whole_line, F.array().cast("array<boolean>")).otherwise(spread(F.col("sentences"), lambda s: s, lambda s: F.lit(True), F.lit(False)))
    lines = dropped.select("doc_id", "line", goes.alias("goes")).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("line", "goes"))).alias("lines"))
    by_line = spread(F.col("lines"), lambda l: l.line, lambda l: l.goes, F.lit(None).cast("array<boolean>"))
    marks = lines.select(F.col("doc_id").alias("__doc_id"), by_line.alias("__goes"), F.size("lines").alias("__dropped"))

    def shortened(line: Column, goes: Column) -> Column:
        kept = F.array_join(F.filter(sentences_of(line), lambda _, i: ~F.coalesce(F.get(goes, i), F.lit(False))), "")
        kept = F.rtrim(F.when(F.get(goes, F.lit(0)), F.ltrim(kept)).otherwise(kept))
        return F.when(goes.isNull(), line).when((F.size(goes) > 0) & (kept != ""), kept)

    kept = F.array_join(F.transform(F.split(column, "\n"), lambda line, i: shortened(line, F.get("__goes", i))), "\n")
    joined = docs.join(marks, F.col("doc_id") == F.col("__doc_id"), "left")
    columns = [F.when(F.col("__dropped").isNull(), F.col(column)).otherwise(kept).alias(column) if c == column else F.col(c) for c in docs.columns if c != "n_dropped"]
    return joined.select(*columns, F.coalesce("__dropped", F.lit(0)).alias("n_dropped"))

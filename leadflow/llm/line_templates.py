"""Boilerplate lines found with a log-template tree, in built-in functions only.

Lines that machines and habits write alike (notices, menus, signatures, log lines) differ
in a few fields: numbers, dates, names.  The tree sorts every line by its number of words
and then by its leading words, words with digits being variable from the start.  The
different lines of a leaf vote word by word: where most agree the word belongs to the
template, where they don't the place is a variable field.  Lines that share most of the
template's words belong to it; the others vote again among themselves.  A leaf without such
a template is split by the words of one place, until each part has one or is too rare.
Lines that are mostly numbers, such as table rows, are compared by their exact words.

A template that occurs in ``min_docs`` different texts or more is boilerplate, and one of
``LONG_WORDS`` words or more already in ``long_min_docs``; copies of a text count once, so a copied document does not turn its own
lines into boilerplate.  The lines are dropped from all documents but the first, so no content
is lost altogether.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.common import read_texts, sent_if_small, stored
from leadflow.session import new_work_dir

MIN_DOCS = 10
#: Passages of so many words don't recur by chance; two texts that share one are enough.
LONG_WORDS = 50
LONG_MIN_DOCS = 2
LEADING_WORDS = 3
#: A word belongs to a template if more than this share of the voting lines has it.
AGREEING = 0.5
#: A template needs this share of fixed words; groups of unrelated lines have less.
FIXED = 0.6
#: A line belongs to a template if it has this share of the template's fixed words.
ALIKE = 0.8
#: Lines with fewer words that have letters, or a smaller share of them, are data rather than text.
REAL_WORDS = 2
REAL_SHARE = 0.5
VARIABLE = "<*>"


def template_words(line: Column) -> Column:
    """The words of a line; those with digits are variable."""
    masked = F.regexp_replace(line, r"(?<!\S)[^\s\d]*+\d\S*", VARIABLE)
    return F.filter(F.split(masked, r"\s+"), lambda w: w != "")


def numbered_lines(docs: DataFrame, min_docs: int, long_min_docs: int) -> DataFrame:
    """(text_key, content, doc_id, number, line, leaf, needed) of every line that has words.

    The leaf comes from the blanks of a line and its leading words, without splitting the rest.
    ``needed`` is the number of texts that make a line of this length boilerplate.
    """
    lines = docs.select("text_key", "content", "doc_id", F.posexplode(F.split("text", "\n")).alias("number", "line"))
    # Few lines have other space than single blanks, and looking for it is cheap.
    spaced = F.lit(False)
    for space in ("  ", "\t", "\r", "\f", "\v"):
        spaced |= F.contains("line", F.lit(space))
    line = F.when(spaced, F.regexp_replace("line", r"\s+", " ")).otherwise(F.col("line"))
    lines = lines.withColumn("line", F.trim(line)).where("line <> ''")
    blanks = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit("")))
    leading = template_words(F.substring_index("line", " ", LEADING_WORDS))
    needed = F.when(blanks + 1 >= LONG_WORDS, min(min_docs, long_min_docs)).otherwise(min_docs)
    return lines.withColumns({"leaf": F.xxhash64(blanks, leading), "needed": needed})


def common_leaves(lines: DataFrame) -> DataFrame:
    """Leaves whose lines come from as many different texts as they need; others can't hold boilerplate."""
    holders = lines.select("leaf", "needed", "content").distinct().groupBy("leaf", "needed").count()
    return holders.where("count >= needed").select("leaf")


def real_words(words: Column) -> Column:
    """The words that have letters, without variable fields."""
    return F.filter(words, lambda w: w.rlike(r"\p{L}"))


def is_text(words: Column) -> Column:
    """Whether a line or template has enough real words to be told from data."""
    real = F.size(real_words(words))
    return (real >= REAL_WORDS) & (real >= F.size(words) * REAL_SHARE)


def common_groups(forms: DataFrame) -> DataFrame:
    """The forms of groups with enough lines to hold boilerplate."""
    groups = forms.groupBy("group", "needed").agg(F.sum("lines").alias("all_lines")).where("all_lines >= needed")
    return forms.join(groups.select("group"), "group", "left_semi")


def group_templates(forms: DataFrame) -> DataFrame:
    """(group, fixed, enough, split): the words that most forms of a group agree on, with null
    for variable fields, whether they are enough for a template, and the place to split at."""
    votes = forms.select("group", F.posexplode("words").alias("place", "word")).groupBy("group", "place", "word").count()
    best = votes.groupBy("group", "place").agg(
        F.max(F.struct("count", "word")).alias("best"), F.sum("count").alias("forms"), F.count("*").alias("choices")
    )
    agreed = F.col("best.count") > F.col("forms") * AGREEING
    # Few choices tell templates apart, many are a field.  Places where nearly all agree come
    # last: if there are no others, most lines fit the template.
    order = F.struct(
        F.col("choices") == 1, F.col("best.count") > F.col("forms") * (1 + ALIKE) / 2, F.col("choices"), F.col("place").alias("place")
    )
    word = F.when(agreed, F.col("best.word"))
    places = best.select("group", "place", word.alias("word"), order.alias("order"))
    fixed = F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda p: p["word"])
    templates = places.groupBy("group").agg(fixed.alias("fixed"), F.min("order")["place"].alias("split"))
    real = F.size(real_words(F.col("fixed")))
    fields = F.size(F.filter("fixed", lambda w: w.isNull()))
    return templates.withColumn("enough", is_text(F.col("fixed")) & (real >= (real + fields) * FIXED))


def find_templates(forms: DataFrame, folder: str) -> DataFrame:
    """(form, template) of every form (form, leaf, needed, words, lines) that may be boilerplate.

    Each round takes the forms that fit their group's template.  The rest stays together if
    most have gone, else it is split, so groups shrink by a share in every round.
    """
    spark = forms.sparkSession
    rest = forms.withColumnRenamed("leaf", "group")
    found = []
    while True:
        path = f"{folder}/round-{len(found)}"
        rest = stored(common_groups(rest), f"{path}/forms")
        if rest.isEmpty():
            break
        templates = stored(group_templates(rest), f"{path}/templates")
        same = F.size(real_words(F.zip_with("words", "fixed", lambda w, f: F.when(w == f, w))))
        fits = F.col("enough") & (same >= F.size(real_words(F.col("fixed"))) * ALIKE)
        placed = stored(rest.join(templates, "group").select(*rest.columns, "split", fits.alias("fits")), f"{path}/placed")
        found.append(placed.where("fits").select("form", F.xxhash64("group", F.lit(len(found))).alias("template")))
        taken = stored(placed.groupBy("group").agg(F.avg(F.col("fits").cast("int")).alias("taken")), f"{path}/taken")
        part = F.when(F.col("taken") < 0.5, F.get("words", F.col("split")))
        rest = placed.where("not fits").join(taken, "group").withColumn("group", F.xxhash64("group", F.lit(len(found)), part))
        rest = rest.select("form", "group", "needed", "words", "lines")
    result = spark.createDataFrame([], "form long, template long")
    for part in found:
        result = result.union(part)
    return result


def boilerplate_lines(docs: DataFrame, min_docs: int, long_min_docs: int) -> DataFrame:
    """(text_key, dropped): the numbers of the lines to drop from each text, sorted."""
    lines = numbered_lines(docs, min_docs, long_min_docs)
    folder = new_work_dir(docs.sparkSession, "line-templates")
    leaves = sent_if_small(stored(common_leaves(lines), f"{folder}/leaves"))
    lines = lines.join(leaves, "leaf", "left_semi").withColumn("words", template_words(F.col("line")))
    lines = lines.withColumn("is_text", is_text(F.col("words")))
    form = F.when(F.col("is_text"), F.xxhash64("leaf", "words")).otherwise(F.xxhash64("line"))
    lines = lines.withColumn("form", form)
    lines = stored(lines.drop("line"), f"{folder}/lines")
    # Equal lines are counted before they are taken apart, so a frequent line has one vote.
    forms = lines.where("is_text").groupBy("form", "leaf", "needed", "words").agg(F.count("*").alias("lines"))
    templates = stored(find_templates(forms, folder), f"{folder}/templates")
    lines = lines.drop("words")
    data = lines.where("not is_text").withColumn("template", F.col("form"))
    placed = lines.where("is_text").join(templates, "form").unionByName(data)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key"))
    holders = placed.groupBy("template", "needed", "content").agg(first.alias("first"))
    recurring = holders.groupBy("template", "needed").agg(F.count("*").alias("docs"), F.min("first")["text_key"].alias("first"))
    recurring = stored(recurring.where("docs >= needed").drop("needed"), f"{folder}/recurring")
    dropped = placed.join(recurring, "template").where(F.col("text_key") != F.col("first"))
    return dropped.groupBy("text_key").agg(F.array_sort(F.collect_set("number")).alias("dropped"))


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines of the given numbers."""
    # One flag per line up to the last dropped one, so that long texts take one pass.
    gaps = F.transform(dropped, lambda n, i: F.concat(
        F.array_repeat(F.lit(True), n - F.when(i == 0, -1).otherwise(F.get(dropped, i - 1)) - 1), F.array(F.lit(False))))
    flags = F.flatten(gaps)
    kept = F.filter(F.arrays_zip(F.split(text, "\n").alias("line"), flags.alias("kept")), lambda x: x["line"].isNotNull() & F.coalesce(x["kept"], F.lit(True)))
    return F.array_join(F.transform(kept, lambda x: x["line"]), "\n")


def drop_boilerplate(
    docs: DataFrame, min_docs: int = MIN_DOCS, long_min_docs: int = LONG_MIN_DOCS, count_column: str | None = "n_dropped"
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``; ``count_column`` gets their number.

    Without a ``count_column`` the columns are those of ``docs``; one that exists is replaced.

    Every row stays, also where no line is left; a null text stays null.  Texts are counted
    as documents by id and content: rows that repeat both are one document and lose the same
    lines.  Of documents with a template the one with the smallest id keeps it; those without
    an id come last.  ``n_chars`` is updated if the rows have it.
    """
    columns = docs.columns
    rows = docs.select(F.struct(*columns).alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("text_key"), F.xxhash64("text").alias("content"))
    keyed = keyed.where("text is not null")
    found = boilerplate_lines(keyed, min_docs, long_min_docs)
    joined = rows.join(found, F.col("row_key") == F.col("text_key"), "left")
    text = F.when(F.col("dropped").isNull(), F.col("row.text")).otherwise(without_lines(F.col("row.text"), F.col("dropped")))
    cleaned = joined.select("row", text.alias("cleaned"), F.coalesce(F.size("dropped"), F.lit(0)).alias("n_dropped"))
    new = {"text": F.col("cleaned"), "n_chars": F.length("cleaned").cast("long")}
    values = {c: new.get(c, F.col("row")[c]) for c in columns} | ({count_column: F.col("n_dropped")} if count_column else {})
    return cleaned.select(*[value.alias(c) for c, value in values.items()])


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without lines whose template recurs across documents."""
    return drop_boilerplate(read_texts(spark, tables_dir).select("doc_id", "text"))

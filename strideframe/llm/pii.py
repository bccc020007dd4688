"""Personal data in texts: fixed patterns, and further spans that boosted trees select from candidates.

The fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
Beside them, broad generators propose every longer number and every long code with
digits. Where numbers stand side by side, every run of them is proposed, so that
proposals overlap. Gradient-boosted trees score the proposals by their form and by the words
before them; a threshold calibrated on held-out examples decides. The examples are
made from templates by rule, as no corpus carries labels for such spans. Everything
here is DataFrame expressions and Spark's own trees.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strideframe.llm.shared import written

#: The fixed patterns in the order in which spans with the same start are listed. They never go back into
#: what they took, and start no second time within a word or number, so that very long ones take no longer.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[\x20-][0-9]++)*+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Broad generators of candidates for the trees.
CANDIDATES = {"number": r"[+(]?[0-9][0-9().\x20/-]{5,}[0-9]", "code": r"[A-Za-z0-9_/+=-]{20,}"}
#: A number without spaces or slashes, and how many of them one candidate may hold beside a whole stretch.
_GROUP, _GROUPS = r"[+(]?[0-9](?:[0-9().-]*[0-9)])?", 8

#: Made-up contexts: ``#`` stands for a digit, ``~`` for a hexadecimal one; a private span stands between ``<`` and ``>``.
PRIVATE = (
    *("call me at <###-###-####>", "tel. <(###) ###-####>", "phone <### ### ####>", "fax <##########>", "mobile <0### #######>"),
    *("card <####-####-####-####>", "paid with <################>", "and then <################> was", "<#### #### #### ####>"),
    *('token = "<~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~>"', "key: <~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~~>", "<password=~~~~~~~~~~~~~~~~~~~~~~~~>"),
    *("ssn <###-##-####>", "account <############>", "the <#################>", "or <+# (###) ###-####> now", "at <+## ### ### ####>"),
    *("with <#### #### #### ####> <#### #### #### ####> and", "<####-####-####-####> <####-####-####-####>", "<################> <################>"),
    *("at <+# (###) ###-####> <+# (###) ###-####>", "<###-###-####> <################> was", "<(###) ###-####> <#### #### #### ####>"),
)
PUBLIC = (
    *("on 20##-##-## it", "from ##/##/20## to", "in 19##-20## they", "version ##.##.####", "about ### ### ### people", "at ##.##.20##"),
    *("pages ####-####", "order ########", "for ###.###.## only", "ratio ##.######", "the ####### of", "isbn ###-#-##-######-#"),
    *("very-long-hyphenated-words-of-20##", "some/path/to/a/page/number/##", "section_title_of_chapter_##", "in #### #### and"),
)
EXAMPLES_A_TEMPLATE = 60
PRECISION = 0.95


def _running(values: Column, op: Callable[[Column, Column], Column]) -> Column:
    """For each value of an array the result of ``op`` over all up to it, in as many passes as the size has bits."""
    passes = F.sequence(F.lit(0), F.length(F.bin(F.size(values))))

    def one(a: Column, k: Column) -> Column:
        far = F.call_function("shiftleft", F.lit(1), k)
        return F.transform(a, lambda x, i: F.when(i >= far, op(x, F.get(a, i - far))).otherwise(x))

    return F.aggregate(passes, values, one)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern: ``start``, ``end`` (code points, end exclusive), ``found`` and the text ``before``."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    empty = F.array().cast("array<struct<start:int,end:int,found:string,before:string>>")
    pairs = F.zip_with(F.slice(F.split(text, pattern), F.lit(1), F.size(found)), found, lambda gap, x: F.struct(gap.alias("gap"), x.alias("found")))

    def spans(p: Column) -> Column:
        ends = _running(F.transform(p, lambda x: F.length(x["gap"]) + F.length(x["found"])), lambda a, b: a + b)
        span = lambda x, end: F.struct(
            (end - F.length(x["found"])).alias("start"), end.alias("end"), x["found"].alias("found"), F.right(x["gap"], F.lit(24)).alias("before")
        )
        return F.zip_with(p, ends, span)

    # The pairs are bound to a variable, so that the text is searched once.
    return F.when(text.rlike(pattern), F.transform(F.array(pairs), spans)[0]).otherwise(empty)


def _digits(x: Column) -> Column:
    return F.regexp_replace(x, "[^0-9]", "")


def _luhn(number: Column) -> Column:
    def step(total: Column, k: Column) -> Column:
        digit = F.substring(number, -k, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(k % 2 == 1, digit).otherwise(twice - F.when(twice > 9, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), step) % 10 == 0


_VALID = {
    "email": lambda x: F.lit(True),
    # A part is at most 255, whatever its leading zeros.
    "ip": lambda x: F.forall(F.split(x, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3)
    & F.forall(F.split(x, r"\."), lambda p: F.right(p, F.lit(3)).cast("int") <= 255),
    "card": lambda x: F.when(F.length(_digits(x)).between(14, 19), _luhn(_digits(x))).otherwise(False),
    "phone": lambda x: F.length(_digits(x)).between(10, 15),
}


def _runs(stretch: Column) -> Column:
    """A stretch of numbers and, if it has several, every run of up to ``_GROUPS`` of them that is long enough."""
    part = lambda first, end, found, before: F.struct(first.alias("start"), end.alias("end"), found.alias("found"), before.alias("before"))
    whole = F.array(part(stretch["start"], stretch["end"], stretch["found"], stretch["before"]))

    joined = lambda groups: F.array_join(F.transform(groups, lambda g: F.concat(g["before"], g["found"])), "")

    def runs_from(groups: Column, a: Column, i: Column) -> Column:
        # The texts are put together from the groups, as cutting them out of a long stretch would take its whole length each time.
        earlier = F.when(i > 0, joined(F.slice(groups, F.greatest(i - 11, F.lit(1)), F.least(i, F.lit(12))))).otherwise("")
        before = F.right(F.concat(stretch["before"], earlier, a["before"]), F.lit(24))
        found = lambda k: F.substring(joined(F.slice(groups, i + 1, k + 1)), F.length(a["before"]) + 1, F.lit(1 << 30))
        return F.transform(
            F.slice(groups, i + 1, F.lit(_GROUPS)), lambda b, k: part(stretch["start"] + a["start"], stretch["start"] + b["end"], found(k), before)
        )

    # The groups are bound to a variable, so that they are found once for each stretch.
    runs = F.flatten(
        F.transform(F.array(matches(stretch["found"], _GROUP)), lambda groups: F.flatten(F.transform(groups, lambda a, i: runs_from(groups, a, i))))
    )
    long_enough = F.filter(runs, lambda r: r["found"].rlike(f"^{CANDIDATES['number']}$") & (r["found"] != stretch["found"]))
    return F.when(stretch["found"].rlike("[\x20/]"), F.concat(whole, long_enough)).otherwise(whole)


def _candidates(text: Column) -> Column:
    """All proposals of the broad generators with the features of their form and context; they may overlap."""

    def proposed(kind: str) -> Column:
        spans = matches(text, CANDIDATES[kind])
        if kind == "code":
            spans = F.filter(spans, lambda s: s["found"].rlike("[0-9]"))
        else:
            spans = F.flatten(F.transform(spans, _runs))
        return F.transform(spans, lambda s: F.struct(F.lit(kind).alias("kind"), s["start"], s["end"], s["found"], s["before"]))

    return F.concat(*map(proposed, CANDIDATES))


def _blanked(text: Column, spans: Column) -> Column:
    """The text with a character that no candidate holds in place of each one in the spans, which are in order."""
    upto = _running(F.transform(spans, lambda s: s["end"]), F.greatest)
    done = F.concat(F.array(F.lit(0)), upto)

    def part(s: Column, at: Column) -> Column:
        # What lies between the spans so far and this one, and what this one adds; the last pair is the text's end.
        first = F.greatest(at, F.coalesce(s["start"], F.length(text)))
        return F.concat(F.substring(text, at + 1, first - at), F.repeat(F.lit("\x01"), F.coalesce(s["end"], F.lit(0)) - first))

    return F.when(F.size(spans) > 0, F.array_join(F.zip_with(spans, done, part), "")).otherwise(text)


FEATURES = {
    "n_chars": lambda c: F.length(c["found"]),
    "n_digits": lambda c: F.length(_digits(c["found"])),
    "n_letters": lambda c: F.length(F.regexp_replace(c["found"], "[^A-Za-z]", "")),
    "n_groups": lambda c: F.size(F.split(c["found"], "[^A-Za-z0-9]+")),
    "longest_group": lambda c: F.array_max(F.transform(F.split(c["found"], "[^A-Za-z0-9]+"), lambda g: F.length(g))),
    "hexadecimal": lambda c: c["found"].rlike("^[0-9a-fA-F]+$").cast("int"),
    "brackets": lambda c: c["found"].rlike(r"[()]").cast("int"),
    "dots": lambda c: F.length(F.regexp_replace(c["found"], r"[^./]", "")),
    "year": lambda c: c["found"].rlike(r"(^|[^0-9])(19|20)[0-9]{2}([^0-9]|$)").cast("int"),
    "named": lambda c: c["before"].rlike(r"(?i)(tel|phone|fax|call|mobile|card|token|key|secret|password|ssn|account)\W*\w{0,3}\W*$").cast("int"),
}


def _features(c: Column) -> list[Column]:
    return [F.coalesce(f(c).cast("double"), F.lit(0.0)).alias(name) for name, f in FEATURES.items()]


def train_selector(spark: SparkSession) -> tuple[PipelineModel, float]:
    """Boosted trees over the made examples, and the lowest score with ``PRECISION`` on those held out."""
    templates = [(t,) for t in (*PRIVATE, *PUBLIC)]
    filled = F.array_join(
        F.transform(
            F.split("template", ""),
            lambda c, i: F.when(c == "#", F.pmod(F.xxhash64("n", i), F.lit(10)).cast("string"))
            .when(c == "~", F.lower(F.hex(F.pmod(F.xxhash64("n", i), F.lit(16)))))
            .otherwise(c),
        ),
        "",
    )
    rows = spark.createDataFrame(templates, "template string").withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(EXAMPLES_A_TEMPLATE))))
    private = F.array_contains("private", F.col("c.found"))
    # Pieces of a private number are no examples: the whole one is longer and goes first. Several numbers in one are wrong.
    usable = private | (F.size("private") == 0) | F.exists("private", lambda p: F.contains(F.col("c.found"), p))
    examples = written(
        rows.select("n", filled.alias("text"))
        .select("n", F.translate("text", "<>", "").alias("text"), F.regexp_extract_all("text", F.lit("<([^>]+)>"), F.lit(1)).alias("private"))
        .select("n", "private", F.explode(_candidates(F.col("text"))).alias("c"))
        .where(usable)
        .select(private.cast("double").alias("label"), "n", *_features(F.col("c")))
        .coalesce(1),
        "pii-examples",
    )
    trees = GBTClassifier(maxIter=10, maxDepth=4, seed=1, featuresCol="form", labelCol="label")
    model = Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="form"), trees]).fit(examples.where("n % 4 > 0"))
    scored = model.transform(examples.where("n % 4 = 0")).select("label", vector_to_array("probability")[1].alias("score"))
    above = Window.orderBy(F.desc("score"))  # a few hundred rows
    exact = scored.withColumn("precision", F.avg("label").over(above)).where(F.col("precision") >= PRECISION)
    return model, max(0.5, exact.agg(F.min("score")).first()[0] or 1.0)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """For each row ``doc_id``, ``base`` and ``added``: arrays of ``start``, ``rank``, ``kind`` and ``end``, in order.

    ``base`` holds the matches of the fixed patterns, leftmost and without overlap within
    a kind; ``added`` the candidates beside them that the trees select. Of selected ones
    that overlap, those with a card's check digit go first, then longer ones. Offsets are code points. Null and empty texts
    hold nothing. Every row is read on its own, repeated rows alike.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))

    def spans(rank: int, kind: str) -> Column:
        valid = F.filter(matches(text, PATTERNS[kind]), lambda s: _VALID[kind](s["found"]))
        return F.transform(valid, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    found = written(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            text.alias("text"),
            F.concat(*(spans(k, kind) for k, kind in enumerate(PATTERNS))).alias("base"),
        )
        .select("row", "doc_id", "base", _blanked(F.col("text"), F.array_sort("base")).alias("rest"))
        .select("row", "doc_id", "base", _candidates(F.col("rest")).alias("candidates")),
        "pii-spans",
    )
    model, threshold = train_selector(spark)
    proposals = found.select("row", F.explode("candidates").alias("c")).select("row", "c.kind", "c.start", "c.end", _VALID["card"](F.col("c.found")).alias("card"), *_features(F.col("c")))
    span = F.struct("start", F.when(F.col("kind") == "number", 4).otherwise(5).alias("rank"), "kind", "end")
    # In the order in which they are taken.
    order = F.struct((~F.col("card")).alias("plain"), (F.col("start") - F.col("end")).alias("shorter"), F.col("start").alias("first"), span.alias("span"))
    chosen = model.transform(proposals).where(vector_to_array("probability")[1] >= threshold).select("row", order.alias("s"))
    # Spans that overlap, also by way of others, form an island; which of them are taken is decided there.
    by_start = Window.partitionBy("row").orderBy("s.span.start", "s.span.end", "s")
    reach = F.max("s.span.end").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    chosen = chosen.withColumn("new", F.coalesce(F.col("s.span.start") >= reach, F.lit(True)).cast("int"))
    islands = chosen.withColumn("island", F.sum("new").over(by_start)).groupBy("row", "island")
    overlap = lambda a, b: (a["start"] < b["end"]) & (b["start"] < a["end"])
    take = lambda taken, s: F.when(F.exists(taken, lambda t: overlap(s, t)), taken).otherwise(F.array_append(taken, s))
    none = F.array().cast("array<struct<start:int,rank:int,kind:string,end:int>>")
    free = islands.agg(F.array_sort(F.collect_list("s"))["span"].alias("spans")).select("row", F.aggregate("spans", none, take).alias("free"))
    selected = free.groupBy("row").agg(F.array_sort(F.flatten(F.collect_list("free"))).alias("added"))
    return found.join(selected, "row", "left").select("doc_id", F.array_sort("base").alias("base"), F.coalesce("added", none).alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

"""Personal data in texts: well-formed spans by rule, irregular ones by boosted trees.

Addresses, numbers and the like in standard form are found by pattern and check digit. Generators
with high recall also propose spans in looser forms, such as ``jane (at) example (dot) org`` or a phone
number without its country code. Boosted trees judge these by format and by the words before them,
and a threshold calibrated on forms and words that the trees have not seen decides which are reported.

Everything runs as DataFrame operations. Positions come from the gaps between matches, summed in
a window, so the cost is linear in the length of a text.
"""

from __future__ import annotations

from functools import reduce
from operator import add, or_

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: A match starts where a run of its characters starts, or where the last match ended, and takes
#: the whole run. So no text makes the search try the same characters again and again.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){11,}+"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
LOOSE_EMAIL = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{2,64}+(?: ?[\[(]at[\])] ?[A-Za-z0-9-]{2,63}(?:(?: ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]{2,63}){1,4}"
    r"| at [A-Za-z0-9-]{2,63}(?: dot [A-Za-z0-9-]{2,63}){1,4})"
)
LOOSE_NUMBER = r"(?<![A-Za-z0-9+.-])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,18}+(?![A-Za-z0-9])"

KINDS = ("email", "ip", "card", "phone")
LOOSE_KINDS = ("loose_email", "loose_number")
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

#: Words before a span that speak for or against personal data.
CUES = {
    "mail": "e-?mail|mail|contact|write|reach",
    "phone": "phone|telephone|call|called|calling|dial|tel|tlf|telefon|mobile|cell|handy|fax|ring|text|sms|whatsapp",
    "identity": "ssn|social security|passport|card|account|patient|licen[cs]e|tax id",
    "other": "order|invoice|ref|reference|room|version|isbn|issn|page|pages|total|price|sku|serial|build|part|model|ticket|article|batch|no",
}
#: A date, or two years.
DATE = (
    r"^(?:(?:19|20)[0-9]{2}[ .-]?[01][0-9][ .-]?[0-3][0-9](?![0-9])|[0-3]?[0-9][ .-][0-3]?[0-9][ .-](?:19|20)[0-9]{2}$"
    r"|(?:1[0-9]|20)[0-9]{2}[ .-]{1,2}(?:1[0-9]|20)[0-9]{2}$)"
)
FEATURES = ("mail_form", "digits", "groups", "first", "last", "zero", "parens", "decimal", "luhn", "year", "date", *CUES)

#: Spellings of numbers and addresses: (kind, spelling, what it is). Each # is a random digit and each ~ a space, hyphen or dot.
#: ``personal`` ones count unless the words before speak against it, ``open`` ones only if those speak for it, ``never`` ones not at all.
FITTED_FORMS = [
    ("loose_number", "(###) ###~####", "personal"), ("loose_number", "###~###~####", "personal"), ("loose_number", "0###~#######", "personal"),
    ("loose_number", "00##~###~#######", "personal"), ("loose_number", "###-##-####", "personal"), ("loose_number", "0##~##~##~##~##", "personal"),
    ("loose_number", "0####~######", "personal"), ("loose_number", "0##~###~####", "personal"),
    ("loose_number", "##~##~##~##", "open"), ("loose_number", "###~####", "open"), ("loose_number", "3###~####", "open"), ("loose_number", "#######", "open"),
    ("loose_number", "5#######", "open"), ("loose_number", "##########", "open"), ("loose_number", "###~###~###", "open"), ("loose_number", "##~##~####", "open"),
    ("loose_number", "############", "never"), ("loose_number", "################", "never"), ("loose_number", "##############", "never"),
    ("loose_number", "20##-0#-1# 1#", "never"), ("loose_number", "20##~0#~1#", "never"), ("loose_number", "1#~0#~20##", "never"), ("loose_number", "20##0#1#", "never"),
    ("loose_number", "19##~20##", "never"), ("loose_number", "#.########", "never"), ("loose_number", "##.######", "never"), ("loose_number", "#~###~###", "never"),
    ("loose_number", "#.## #.## #.## #.##", "never"), ("loose_number", "978~#~##~######~#", "never"), ("loose_number", "10.#.#####.####", "never"),
    ("loose_number", "20##~####~####", "never"), ("loose_number", "####~####~####~####", "never"), ("loose_number", "##.#.##.####", "never"),
    ("loose_email", "user## (at) mail# (dot) org", "personal"), ("loose_email", "first.last# at mail## dot com", "personal"), ("loose_email", "user# [at] site##.net", "personal"),
    ("loose_email", "jane.doe (at) example (dot) org", "personal"), ("loose_email", "info at example dot com", "personal"),
    ("loose_email", "looked at point dot #", "never"), ("loose_email", "####### at ## dot ##", "never"), ("loose_email", "## at ## dot ##", "never"),
]
FITTED_WORDS = {
    "for": ["phone: ", "call me on ", "call ", "tel. ", "contact ", "mobile ", "ssn ", "passport "],
    "neutral": ["", "and ", "the ", "with "],
    "against": ["order ", "version ", "isbn ", "invoice ", "reference "],
}
#: Other spellings and words, to calibrate with.
CALIBRATION_FORMS = [
    ("loose_number", "(0##) ###~####", "personal"), ("loose_number", "0##~###~##~##", "personal"), ("loose_number", "0###~###~###", "personal"),
    ("loose_number", "###~##~##", "open"), ("loose_number", "##~###~###", "open"), ("loose_number", "6########", "open"),
    ("loose_number", "20##~1#~0#", "never"), ("loose_number", "0#~1#~19##", "never"), ("loose_number", "18##~19##", "never"), ("loose_number", "##.#######", "never"),
    ("loose_number", "#~###~###~###", "never"), ("loose_number", "979~##~####~##~#", "never"), ("loose_number", "###############", "never"),
    ("loose_email", "office[at]example.net", "personal"), ("loose_email", "j.roe# at post# dot net", "personal"), ("loose_email", "####### at # dot #", "never"),
]
CALIBRATION_WORDS = {
    "for": ["ring ", "fax: ", "whatsapp ", "dial ", "patient "],
    "neutral": ["was ", "of ", "in "],
    "against": ["page ", "total ", "serial ", "part ", "ticket "],
}
TRAINING_ROWS = 6_000
PRECISION = 0.97


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether a string of at most 19 digits ends in the right check digit."""
    padded = F.lpad(digits, 19, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    return reduce(add, ((doubled if k % 2 else padded).substr(19 - k, 1).cast("int") for k in range(19))) % 10 == 0


def _well_formed(kind: Column, value: Column) -> Column:
    digits = _digits(value)
    return (
        F.when(kind == "ip", value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$"))
        .when(kind == "card", F.length(digits).between(12, 19) & passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )


def _matches(text: Column, kind: str, pattern: str, needs: Column) -> Column:
    """(kind, found), where ``found`` pairs each match with the gap before it; a last gap has no match.

    ``needs`` is a cheap test that every text with a match passes.
    """
    found = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    return F.struct(F.lit(kind).alias("kind"), F.when(needs, found).alias("found"))


def _candidates(docs: DataFrame) -> DataFrame:
    """One row per match with its span and the words before it, and one row of kind '' per document."""
    text = F.coalesce("text", F.lit(""))
    digit, sign = text.rlike("[0-9]"), F.contains(text, F.lit("@"))
    spelled = text.rlike(r"[\[(]at[\])]| dot ")
    itself = F.struct(F.lit("").alias("kind"), F.array(F.struct(F.lit("").alias("gap"), F.lit("").alias("value"))).alias("found"))
    kinds = F.array(
        itself,
        _matches(text, "email", EMAIL, sign),
        _matches(text, "ip", IP, digit),
        _matches(text, "card", CARD, digit),
        _matches(text, "phone", PHONE, digit),
        _matches(text, "loose_email", LOOSE_EMAIL, spelled),
        _matches(text, "loose_number", LOOSE_NUMBER, digit),
    )
    matches = (
        docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.explode(kinds).alias("of"))
        .select("doc_id", "text_key", "of.kind", F.posexplode("of.found").alias("nth", "match"))
        .where("match.value is not null")
        .select("doc_id", "text_key", "kind", "nth", "match.value", F.length("match.gap").alias("gap"), F.lower(F.right("match.gap", F.lit(24))).alias("before"))
        .dropDuplicates(["doc_id", "text_key", "kind", "nth"])
        .repartition("doc_id", "text_key")
    )
    earlier = Window.partitionBy("doc_id", "text_key", "kind").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(earlier)
    return matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("value"))


def _features(rows: DataFrame) -> DataFrame:
    """``rows`` with a vector of what a span (kind, value) and the text before it look like."""
    digits = _digits(F.col("value"))
    features = {
        "mail_form": F.col("kind") == "loose_email",
        "digits": F.length(digits),
        "groups": F.size(F.split("value", "[^0-9]+")),
        "zero": digits.startswith("0"),
        "parens": F.length(F.regexp_replace("value", "[^(]", "")),
        "decimal": F.col("value").rlike(r"^[0-9]{1,3}[.][0-9]{5,}$"),
        "luhn": F.length(digits).between(12, 19) & passes_luhn(digits),
        "first": F.length(F.regexp_extract("value", "^[^0-9]*([0-9]+)", 1)),
        "last": F.length(F.regexp_extract("value", "([0-9]*)$", 1)),
        "year": F.col("value").rlike("^(?:1[5-9]|20)[0-9]{2}[ .-]"),
        "date": F.col("value").rlike(DATE),
    } | {name: F.col("before").rlike(rf"\b(?:{words})\b") for name, words in CUES.items()}
    named = rows.withColumns({f"_{name}": features[name].cast("double") for name in FEATURES})
    return VectorAssembler(inputCols=[f"_{name}" for name in FEATURES], outputCol="_features").transform(named).drop(*(f"_{name}" for name in FEATURES))


def training_spans(spark: SparkSession, forms: list[tuple[str, str, str]], words: dict[str, list[str]], rows: int = TRAINING_ROWS) -> DataFrame:
    """Invented spans with the words before them (kind, value, before); label 1 for personal data.

    Every form meets every group of words, so the trees learn when it is the form that counts and when the words.
    """
    def listed(fields: list[str], values: list[tuple]) -> Column:
        return F.array(*(F.struct(*(F.lit(value).alias(name) for name, value in zip(fields, row))) for row in values))

    said = [(side, text) for side, texts in words.items() for text in texts]
    picked = spark.range(0, rows, 1, 2).select(
        F.get(listed(["kind", "value", "what"], forms), (F.col("id") % len(forms)).cast("int")).alias("form"),
        F.get(listed(["side", "text"], said), (F.floor(F.col("id") / len(forms)) % len(said)).cast("int")).alias("said"),
        F.lpad(F.abs(F.xxhash64("id")).cast("string"), 19, "7").alias("number"),
        F.substring(F.lit(" -."), F.pmod(F.hash("id"), F.lit(3)) + 1, F.lit(1)).alias("sign"),
    )
    filled = reduce(lambda value, k: F.regexp_replace(value, "^([^#]*)#", F.concat(F.lit("$1"), F.substring("number", 19 - k, 1))), range(17), F.replace(F.col("form.value"), F.lit("~"), F.col("sign")))
    personal = F.when(F.col("form.what") == "personal", F.col("said.side") != "against").otherwise((F.col("form.what") == "open") & (F.col("said.side") == "for"))
    return picked.select(personal.cast("double").alias("label"), "form.kind", filled.alias("value"), F.col("said.text").alias("before"))


def fit_span_judge(spans: DataFrame, others: DataFrame, precision: float = PRECISION) -> tuple[GBTClassificationModel, dict[str, float]]:
    """Boosted trees fitted to labelled ``spans``, and per kind the lowest score that is precise enough on ``others``.

    A kind for which no score reaches ``precision`` gets a threshold above 1 and reports nothing.
    """
    model = GBTClassifier(labelCol="label", featuresCol="_features", maxIter=15, maxDepth=5, seed=7).fit(_features(spans).select("label", "_features"))
    scored = model.transform(_features(others)).select("kind", "label", vector_to_array("probability")[1].alias("score"))
    levels = scored.select("*", F.explode(F.array(*(F.lit(k / 20) for k in range(10, 20)))).alias("level")).where("score >= level")
    precise = levels.groupBy("kind", "level").agg(F.avg("label").alias("precision")).where(F.col("precision") >= precision)
    found = dict(precise.groupBy("kind").agg(F.min("level")).collect())
    return model, {kind: found.get(kind, 2.0) for kind in LOOSE_KINDS}


def find_personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_email, n_ip, n_card, n_phone, n_loose, base_sha256 and spans.

    Spans are written ``kind:start:end``, in code points with an exclusive end, by start.
    ``base_sha256`` covers the four well-formed kinds. A loose span is reported if it does not
    touch a well-formed one. Null texts count as empty; rows that repeat both id and text give one row.
    """
    spark = docs.sparkSession
    model, thresholds = fit_span_judge(training_spans(spark, FITTED_FORMS, FITTED_WORDS), training_spans(spark, CALIBRATION_FORMS, CALIBRATION_WORDS))
    candidates = _candidates(docs)
    base = F.col("kind").isin(*KINDS)
    checked = candidates.where(~base | _well_formed(F.col("kind"), F.col("value")))
    judged = model.transform(_features(checked)).withColumn("score", vector_to_array("probability")[1])
    passed = reduce(or_, ((F.col("kind") == kind) & (F.col("score") >= level) for kind, level in thresholds.items()))
    kept = judged.where((F.col("kind") == "") | base | passed).select("doc_id", "text_key", "kind", "start", "end")

    in_order = Window.partitionBy("doc_id", "text_key").orderBy("start", "end", "kind")
    last_end = F.max(F.when(base, F.col("end"))).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(base, F.col("start"))).over(in_order.rowsBetween(1, Window.unboundedFollowing))
    touches = F.coalesce(last_end > F.col("start"), F.lit(False)) | F.coalesce(next_start < F.col("end"), F.lit(False))
    spans = kept.withColumn("touches", touches).where(base | (F.col("kind") == "") | ~F.col("touches"))

    order = F.array_position(F.array(*map(F.lit, (*KINDS, *LOOSE_KINDS))), F.col("kind"))
    span = F.struct("start", order.alias("order"), F.concat_ws(":", "kind", "start", "end").alias("written"))
    joined = {name: F.array_join(F.transform(F.sort_array(F.collect_list(F.when(of, span))), lambda s: s["written"]), ",") for name, of in (("base", base), ("spans", F.col("kind") != ""))}
    counts = [F.count_if(F.col("kind") == kind).alias(f"n_{kind}") for kind in KINDS]
    return (
        spans.groupBy("doc_id", "text_key")
        .agg(*counts, F.count_if(F.col("kind").isin(*LOOSE_KINDS)).alias("n_loose"), joined["base"].alias("base"), joined["spans"].alias("spans"))
        .select("doc_id", *(f"n_{kind}" for kind in KINDS), "n_loose", F.sha2("base", 256).alias("base_sha256"), "spans")
    )

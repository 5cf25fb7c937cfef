"""Personal data in texts: by its form, and by the words around it.

Identifiers of a fixed form (addresses, cards, phone numbers) are found first and serve as seeds. The words in front of
them are patterns, such as "call me on". Patterns and the identifiers they lead to form a graph: a pattern is as
good as the identifiers behind it are certain, and an identifier that only resembles a kind is as certain as its patterns are
good. The two are worked out in turn, from the seeds on. What stands behind a good pattern and resembles its kind is
found too, for example a phone number without its country code.

Only SQL functions touch the texts. From the first step on, rows are matches, not texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import bind, join_spread, running_total
from tessera.session import shared_dir

_LOCAL, _HOST = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_TOKEN = "[A-Za-z0-9@+._/:-]"

#: A long run of letters or digits is tried once, from its start or from the last match on, so the time stays in proportion to the text.
FORMS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_HOST}++(?:\.{_HOST}++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = tuple(FORMS)
OTHER = rf"(?<!{_TOKEN})(?={_TOKEN}*[0-9@]){_TOKEN}++(?:\)?\x20\(?[0-9][0-9./-]*+)*+"
#: What an identifier looks like whose form doesn't prove its kind.
ALIKE = {
    "email": r"^[^@]+@[^@]*[^@.]$",
    "ip": r"^(?=.*[0-9])[0-9A-Fa-f]*([.:]+[0-9A-Fa-f]+){3,7}$",
    "card": r"^[0-9]([ -]?[0-9]){11,18}$",
    "phone": r"^([ ()./-]*[0-9]){6,15}$",
}
EDGE, INSIDE = "\x01", "\x02"
CONTEXT = 40  # characters before an identifier in which its two words are sought
PATTERN_SIZE, CERTAIN, ROUNDS = 5, 0.7, 3


def _digits(value: str) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right: every second digit from the right counts twice, with its own digits added up."""
    def part(digit: Column, at: Column) -> Column:
        n = digit.cast("int") * (at % 2 + 1)
        return n - F.when(n > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), part), F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid() -> Column:
    n = F.length(_digits("value"))
    part = "0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    kind = F.col("kind")
    return (F.when(kind == "ip", F.col("value").rlike(rf"^{part}(\.{part}){{3}}$"))
            .when(kind == "card", F.when(n.between(13, 19), _luhn(_digits("value"))).otherwise(False))
            .when(kind == "phone", n.between(9, 15))
            .when(kind == "other", reduce(Column.__or__, [F.col("value").rlike(p) for p in ALIKE.values()]))
            .otherwise(True))


def _matches(rows: DataFrame) -> DataFrame:
    """(doc_id, digest, kind, start, end, value, context) of all that has the form of a kind, or might be one (``other``)."""
    text = F.replace(F.col("text"), F.lit(EDGE), F.lit(INSIDE))
    marked = F.array(*[F.struct(F.lit(kind).alias("kind"), F.regexp_replace(text, f"({form})", f"{EDGE}$1{EDGE}").alias("marked"))
                       for kind, form in [*FORMS.items(), ("other", OTHER)]])
    found = rows.select("doc_id", "digest", F.inline(F.filter(marked, lambda x: x["marked"].contains(F.lit(EDGE)))))

    def parts(cut: Column) -> Column:
        """For each match: what it is, the text before it back to the last one, and both sizes."""
        return F.transform(F.sequence(F.lit(1), F.size(cut) - 2, F.lit(2)), lambda i: F.struct(
            F.get(cut, i).alias("value"), F.right(F.get(cut, i - 1), F.lit(CONTEXT)).alias("context"), F.length(F.get(cut, i - 1)).alias("gap")))

    each = found.select("doc_id", "digest", "kind", F.posexplode(bind(F.split("marked", EDGE), parts)).alias("at", "m")).select(
        "doc_id", "digest", "kind", "at", "m.*").withColumn("step", F.col("gap") + F.length("value"))
    # rows that repeat an id and a text are one here
    laid = running_total(each.dropDuplicates(["doc_id", "digest", "kind", "at"]), ["doc_id", "digest", "kind"], ["at"], "step", "before")
    start = F.col("before") + F.col("gap")
    value = F.when(F.col("kind") == "other", F.regexp_extract("value", "^(.*[A-Za-z0-9]|)", 1)).otherwise(F.col("value"))
    placed = laid.withColumn("start", start).withColumn("value", value).where(_valid())
    words = F.split(F.trim(F.regexp_replace(F.lower("context"), r"\s+", " ")), " ")
    return placed.select("doc_id", "digest", "kind", "start", (F.col("start") + F.length("value")).alias("end"), F.lower("value").alias("value"),
                         F.translate(F.concat_ws(" ", F.slice(words, -F.least(F.size(words), F.lit(2)), 2)), "123456789", "000000000").alias("context"))


def _apart(matches: DataFrame) -> DataFrame:
    """``matches`` without the uncertain ones that overlap a certain one."""
    text = Window.partitionBy("doc_id", "digest").orderBy("start")
    sure = F.col("kind") != "other"
    behind = F.max(F.when(sure, F.col("end"))).over(text.rangeBetween(Window.unboundedPreceding, 0))
    ahead = F.min(F.when(sure, F.col("start"))).over(text.rangeBetween(0, Window.unboundedFollowing))
    marked = matches.withColumn("behind", behind).withColumn("ahead", ahead)
    return marked.where(sure | (F.coalesce(F.col("behind") <= F.col("start"), F.lit(True)) & F.coalesce(F.col("ahead") >= F.col("end"), F.lit(True)))).drop("behind", "ahead")


def good_patterns(matches: DataFrame) -> DataFrame:
    """(context, and a score from 0 to 1 for each kind) of the contexts that lead to at least PATTERN_SIZE different identifiers.

    The score of a context is the mean certainty of what stands behind it, with one more that has none. Seeds are certain; others have
    the mean score of their contexts, for the kinds they resemble. A few rounds carry the certainty from the seeds over the graph.
    """
    known = [F.max((F.col("kind") == k).cast("double")).alias(f"seed_{k}") for k in KINDS]
    may = [F.max((F.col("kind") == "other").cast("int") * F.col("value").rlike(ALIKE[k]).cast("int")).alias(f"may_{k}") for k in KINDS]
    edges = matches.where("context != ''").groupBy("context", "value").agg(*known, *may)
    wide = edges.groupBy("context").agg(F.count("*").alias("n")).where(F.col("n") >= PATTERN_SIZE)
    edges = edges.join(wide.select("context"), "context", "left_semi").select("*", *[F.col(f"seed_{k}").alias(k) for k in KINDS]).checkpoint()
    score = [(F.sum(k) / (F.count("*") + 1)).alias(f"by_{k}") for k in KINDS]
    for _ in range(ROUNDS - 1):
        patterns = edges.groupBy("context").agg(*score, F.count("*").alias("n"))
        led = join_spread(edges.drop(*KINDS), patterns, "context", "n").drop("n")
        means = led.groupBy("value").agg(*[F.avg(f"by_{k}").alias(f"by_{k}") for k in KINDS], F.count("*").alias("n"))
        certain = [F.greatest(f"seed_{k}", F.col(f"by_{k}") * F.col(f"may_{k}")).alias(k) for k in KINDS]
        edges = join_spread(edges.drop(*KINDS), means, "value", "n").select(*edges.drop(*KINDS).columns, *certain).checkpoint()
    return edges.groupBy("context").agg(*score).withColumnsRenamed({f"by_{k}": k for k in KINDS})


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in each document: one row per input row with doc_id and found, an array of (kind, start, end).

    Takes doc_id and text; other columns are ignored. Places count characters from 0, the end excluded. Kinds are email, ip, card and
    phone, and likely_ with one of these for what only its context gives away. They stand in this order, then by place. Kinds
    may overlap. Null and empty texts have none. Rows without an id are searched like others; repeated rows get the same result.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("name"), F.col("doc_id").cast("long"), text.alias("text"),
                       F.unhex(F.md5(text)).alias("digest"))
    matches = _apart(_matches(rows.select(F.col("name").alias("doc_id"), "digest", "text"))).checkpoint()
    best = F.greatest(*KINDS)
    patterns = good_patterns(matches).where(best >= CERTAIN).select("context", F.coalesce(*[F.when(F.col(k) == best, F.lit(k)) for k in KINDS]).alias("likely"))
    others = matches.where("kind = 'other'")
    patterns = patterns.join(others.groupBy("context").agg(F.count("*").alias("n")), "context")
    resembles = reduce(Column.__or__, [(F.col("likely") == k) & F.col("value").rlike(p) for k, p in ALIKE.items()])
    likely = join_spread(others, patterns, "context", "n").where(resembles).withColumn("kind", F.concat(F.lit("likely_"), "likely"))
    order = F.array_position(F.array(*[F.lit(k) for k in (*KINDS, *[f"likely_{k}" for k in KINDS])]), F.col("kind"))
    spans = matches.where("kind != 'other'").unionByName(likely.select(*matches.columns)).groupBy("doc_id", "digest").agg(
        F.array_sort(F.collect_list(F.struct(order.alias("order"), "start", "end", "kind"))).alias("found"))
    found = F.transform(F.coalesce("found", F.array()), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return rows.drop("text").join(spans.withColumnRenamed("doc_id", "name"), ["name", "digest"], "left").select("doc_id", found.alias("found"))

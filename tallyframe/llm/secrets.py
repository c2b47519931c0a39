"""Credentials in texts, found with SQL expressions only.

Known shapes (assignments to a name such as ``password``, cloud access keys,
long hexadecimal strings) always count. Other long tokens count if a battery of
statistical tests cannot tell them from random characters of their encoding.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.storage import stored

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
#: Kind, pattern and least length; the length of an assignment is that of its value.
KNOWN_SHAPES = (
    ("assign", ASSIGNMENT, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 20),
    ("hex", r"[0-9a-f]{24,}", 24),
)
#: Tokens that the battery looks at: long ones that mix digits and letters.
TOKEN = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}"
#: Encodings by the characters a token has, from the narrowest, with their alphabets.
ENCODINGS = (
    ("hex", r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    ("base32", r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base36", r"^([0-9a-z]+|[0-9A-Z]+)$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("base64", r"^.*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: By encoding, how often two neighbours in random text are both small letters, both capitals or both digits.
SAME_KIND = {"hex": 0.531, "base32": 0.695, "base36": 0.599, "base64": 0.356}
KINDS = "[a-z]+|[A-Z]+|[0-9]+|[+/_-]+"
#: Expected share of truly random tokens among those that the tests call ordered.
FALSE_DISCOVERIES = 0.05
#: p-values are counted in this many steps for each tenfold, down to LEAST_P.
STEPS_PER_DECADE, LEAST_P = 10, 1e-12
REDACTED = "[secret]"


def _spans(text: Column, pattern: str) -> Column:
    """Matches of a pattern, leftmost first, as structs of start, end and match.

    SQL gives a pattern's matches and the text between them; adding up both
    lengths gives the offsets, in characters.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    steps = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda gap, hit: F.struct(gap.alias("gap"), hit.alias("hit")))
    none = F.array().cast("array<struct<start:int,end:int,hit:string>>")
    return F.aggregate(
        steps,
        none,
        lambda done, step: F.concat(done, F.array(_next_span(done, step))),
    )


def _next_span(done: Column, step: Column) -> Column:
    start = F.coalesce(F.try_element_at(done, F.lit(-1))["end"], F.lit(0)) + F.length(step["gap"])
    return F.struct(start.alias("start"), (start + F.length(step["hit"])).alias("end"), step["hit"].alias("hit"))


def _known(text: Column) -> dict[str, Column]:
    """Spans of each known shape."""
    found = {}
    for kind, pattern, least in KNOWN_SHAPES:
        spans = F.when(text.rlike(pattern), _spans(text, pattern))
        if kind == "assign":
            spans = F.filter(spans, lambda x: F.length(F.regexp_extract(x["hit"], ASSIGNMENT, 2)) >= least)
        found[kind] = F.coalesce(spans, F.array().cast("array<struct<start:int,end:int,hit:string>>"))
    return found


def _normal_tail(z: Column) -> Column:
    """Two-sided tail of the normal distribution, to about 1e-7 (Abramowitz and Stegun 26.2.17)."""
    x = F.least(F.abs(z), F.lit(12.0))
    t = 1 / (1 + 0.2316419 * x)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.least(F.lit(1.0), 2 * F.exp(-x * x / 2) / 2.5066282746310002 * series)


def _battery(tokens: DataFrame) -> DataFrame:
    """Add each token's encoding and ``p``: how likely random characters look at least as ordered.

    Four tests share the evidence: chi-squared for an even use of the alphabet,
    the number of runs above and below its middle, the correlation of neighbours,
    and the number of runs of small letters, capitals and digits, which are long
    in names made of words. The smallest p-value counts, times four.
    """
    encoding, alphabet = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name, pattern, letters in reversed(ENCODINGS):
        fits = F.col("hit").rlike(pattern)
        encoding = F.when(fits, F.lit(name)).otherwise(encoding)
        alphabet = F.when(fits, F.lit(letters)).otherwise(alphabet)
    plain = F.when(F.col("encoding").isin("hex", "base36"), F.lower("hit")).otherwise(F.translate("hit", "-_", "+/"))
    codes = F.transform(F.split("plain", ""), lambda c: (F.instr(F.col("alphabet"), c) - 1).cast("double"))
    n, size = F.size("codes"), F.length("alphabet")

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)

    # The squares of all letters' counts: in sorted order the k-th copy of a letter adds 2k - 1.
    none = F.struct(F.lit(-2.0).alias("letter"), F.lit(0.0).alias("copies"), F.lit(0.0).alias("squares"))

    def counted(state: Column, code: Column) -> Column:
        copies = F.when(code == state["letter"], state["copies"] + 1).otherwise(1.0)
        return F.struct(code.alias("letter"), copies.alias("copies"), (state["squares"] + 2 * copies - 1).alias("squares"))

    squares = F.aggregate(F.array_sort("codes"), none, counted, lambda state: state["squares"])
    chi = (size / n * squares - n) / (size - 1)
    chi_z = (F.pow(chi, F.lit(1 / 3)) - (1 - 2 / (9 * (size - 1)))) / F.sqrt(2 / (9 * (size - 1)))
    middle = (size - 1) / 2
    high = F.transform("codes", lambda c: (c > middle).cast("double"))
    neighbours = F.slice("codes", 2, n - 1)
    turns = total(F.zip_with(F.slice("codes", 1, n - 1), neighbours, lambda a, b: ((a > middle) != (b > middle)).cast("double")))
    ups = total(high)
    expected = 2 * ups * (n - ups) / n
    spread = F.sqrt(expected * F.greatest(expected - 1, F.lit(0.5)) / F.greatest(n - 1, F.lit(1)))
    runs_z = F.when((ups == 0) | (ups == n), F.lit(12.0)).otherwise((turns - expected) / spread)
    mean = total(F.col("codes")) / n
    products = total(F.zip_with(F.slice("codes", 1, n - 1), neighbours, lambda a, b: (a - F.col("mean")) * (b - F.col("mean"))))
    variance = total(F.transform("codes", lambda c: (c - F.col("mean")) * (c - F.col("mean"))))
    serial_z = F.when(variance == 0, F.lit(12.0)).otherwise(products / variance * F.sqrt(n))
    same = F.element_at(F.create_map(*(F.lit(x) for pair in SAME_KIND.items() for x in pair)), F.col("encoding"))
    alike = n - F.regexp_count("hit", F.lit(KINDS))
    kinds_z = (alike - (n - 1) * same) / F.sqrt((n - 1) * same * (1 - same))
    smallest = F.least(*(_normal_tail(F.col(z)) for z in ("chi_z", "runs_z", "serial_z", "kinds_z")))
    return (
        tokens.withColumns({"encoding": encoding, "alphabet": alphabet})
        .withColumn("plain", plain)
        .withColumn("codes", codes)
        .withColumn("mean", mean)
        .withColumns({"chi_z": F.greatest(chi_z, F.lit(0.0)), "runs_z": runs_z, "serial_z": serial_z})
        .withColumn("kinds_z", F.greatest(kinds_z, F.lit(0.0)))
        .withColumn("p", F.greatest(F.lit(LEAST_P), F.least(F.lit(1.0), 4 * smallest)))
        .drop("alphabet", "plain", "codes", "mean", "chi_z", "runs_z", "serial_z", "kinds_z")
    )


def _ordered_limits(tested: DataFrame) -> Column:
    """Largest p-value that still counts as ordered, by a token's encoding and length class.

    Controls false discoveries (Benjamini and Hochberg) within a class, since
    short tokens give the tests less to go by. Only counts per step of p are
    ranked, which are a few thousand rows at any scale.
    """
    group = ["encoding", "length_class"]
    counts = tested.groupBy(*group, "step").agg(F.count("*").alias("n"), F.max("p").alias("p"))
    ranked = counts.select(
        *group, "p",
        F.sum("n").over(Window.partitionBy(*group).orderBy("p")).alias("rank"),
        F.sum("n").over(Window.partitionBy(*group)).alias("all"),
    )
    limits = ranked.where(F.col("p") <= FALSE_DISCOVERIES * F.col("rank") / F.col("all"))
    limit = F.lit(0.0)
    for row in limits.groupBy(*group).agg(F.max("p").alias("limit")).collect():
        here = (F.col("encoding") == row.encoding) & (F.col("length_class") == row.length_class)
        limit = F.when(here, row.limit).otherwise(limit)
    return limit


def find_secrets(docs: DataFrame) -> DataFrame:
    """Find the credentials in every text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns a
    row for each input row: ``doc_id``, ``text_hash`` and ``spans``, an array of
    structs ``kind``, ``start`` and ``end`` (in characters, end exclusive) by
    start, then by kind as listed. Kinds are ``assign``, ``access`` and ``hex``,
    leftmost and not overlapping within a kind, and ``random`` for tokens that
    no known shape covers.

    A text that is null or empty has no spans. Repeated rows get the same spans,
    and rows without doc_id are treated like any other. Texts are read once:
    what is found, without the texts, is kept in the shared folder.
    """
    text = F.coalesce("text", F.lit(""))
    known = _known(text)
    spans = F.concat(*(_labelled(known[kind], order, kind) for order, kind in enumerate(known)))
    tokens = F.when(text.rlike(TOKEN), _spans(text, TOKEN))
    found = stored(
        docs.select(
            "doc_id", F.xxhash64("text").alias("text_hash"), spans.alias("known"), tokens.alias("tokens")
        ),
        "secrets",
    )
    uncovered = F.filter(
        F.coalesce("tokens", F.array()),
        lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"])),
    )
    tested = _battery(found.select("doc_id", "text_hash", F.explode(uncovered).alias("token")).select(
        "doc_id", "text_hash", "token.*").distinct())
    tested = tested.withColumns({
        "length_class": F.least(F.floor(F.log2(F.length("hit") / 10)), F.lit(6)),
        "step": F.floor(-F.log10("p") * STEPS_PER_DECADE),
    })
    tested = stored(tested.drop("hit"), "tested-tokens")
    random = tested.where(F.col("p") > _ordered_limits(tested)).groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", F.lit(len(KNOWN_SHAPES)).alias("order"), F.lit("random").alias("kind"), "end")).alias("more"))
    random = random.toDF("random_id", "random_hash", "more")
    same = found["doc_id"].eqNullSafe(random["random_id"]) & (found["text_hash"] == random["random_hash"])
    every = F.array_sort(F.concat("known", F.coalesce("more", F.array())))
    return found.join(random, same, "left").select(
        "doc_id", "text_hash",
        F.transform(every, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def _labelled(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end")))


def redact(docs: DataFrame) -> DataFrame:
    """Replace every secret in ``text`` by :data:`REDACTED`; all rows and other columns stay as they are."""
    found = find_secrets(docs).where(F.size("spans") > 0).distinct().toDF("found_id", "found_hash", "found_spans")
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    text = docs["text"]
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))

    def cut(state: Column, span: Column) -> Column:
        before = F.substring(text, state["done"] + 1, F.greatest(span["start"] - state["done"], F.lit(0)))
        mark = F.when(span["start"] >= state["done"], F.lit(REDACTED)).otherwise("")
        return F.struct(
            F.concat(state["text"], before, mark).alias("text"),
            F.greatest(state["done"], span["end"]).alias("done"),
        )

    clean = F.aggregate(found["found_spans"], start, cut, lambda s: F.concat(s["text"], F.substring(text, s["done"] + 1, F.length(text))))
    columns = [F.when(found["found_spans"].isNull(), text).otherwise(clean).alias("text") if c == "text" else docs[c] for c in docs.columns]
    return docs.join(found, same, "left").select(*columns)

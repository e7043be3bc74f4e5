"""Find credentials by their form, and other secrets by how random they look."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import id_and_text, let

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kind, pattern, group whose length counts, least length. Spans with the same start follow this order.
FORMS = [
    ("assign", ASSIGN, 2, 12),
    ("access", r"AKIA[A-Z0-9]+", 0, 18),
    ("hex", r"[0-9a-f]{16,}", 0, 16),
]
LEAST = 20
TOKEN = rf"[A-Za-z0-9+/_-]{{{LEAST},}}={{0,2}}"
# Common words that names are made of.
WORDS = ("account album api backup book build cache city client config data docs export factory file get green group handler image index "
         "invoice item list map module new north order page photo public queue report river service set stock storage stream table test "
         "user version web").split()
# Encodings from the narrowest: name, pattern of the whole token, alphabet in order of value.
ENCODINGS = [
    ("hex", r"\A[0-9A-F]+\z|\A[0-9a-f]+\z", "0123456789abcdef"),
    ("base32", r"\A[A-Z2-7]+=*\z", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("base64", r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
]
KINDS = [26 / 64, 52 / 64, 62 / 64]
CHANGES = 1 - (2 * 26 ** 2 + 10 ** 2 + 2 ** 2) / 64 ** 2
# Tokens are compared with others of similar length, as short ones tell less. Bounds are exclusive.
LENGTH_CLASSES = [24, 32, 48, 96]
# Probabilities are counted in steps of a twentieth of a power of ten.
STEPS = 20


def running_sums(lengths: Column) -> Column:
    """Sum of the elements before each element, in blocks so that long arrays stay cheap."""
    block = F.greatest(F.lit(1), F.sqrt(F.size(lengths)).cast("int"))
    add = lambda part: F.aggregate(part, F.lit(0), lambda total, n: total + n)

    def within(bases: Column) -> Column:
        return F.transform(lengths, lambda _, i: F.get(bases, F.floor(i / block).cast("int"))
                           + add(F.slice(lengths, F.floor(i / block).cast("int") * block + 1, i % block)))

    bases = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / block).cast("int")),
                        lambda b: add(F.slice(lengths, F.lit(1), b * block)))
    return let(bases, within)


def matches(text: Column, kind: str, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Spans of the matches of ``pattern`` whose ``group`` has ``least`` characters or more; null if nothing matches.

    The pieces between matches and the matches themselves add up to the
    positions, in characters; ``stop`` is exclusive.
    """
    order = [form[0] for form in FORMS].index(kind) if kind != "random" else len(FORMS)
    pieces = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
                      F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("counted"),
                      F.transform(F.split(text, pattern, -1), F.length).alias("gaps"))

    def spans(known: Column) -> Column:
        steps = F.transform(known["found"], lambda token, i: F.length(token) + F.get(known["gaps"], i))
        return let(running_sums(steps), lambda before: F.transform(known["found"], lambda token, i: F.struct(
            (F.get(before, i) + F.get(known["gaps"], i)).alias("start"), F.lit(order).alias("order"),
            (F.get(before, i) + F.get(known["gaps"], i) + F.length(token)).alias("stop"), F.lit(kind).alias("kind"),
            token.alias("token"), F.length(F.get(known["counted"], i)).alias("counted"))))

    return F.when(F.rlike(text, F.lit(pattern)), F.filter(let(pieces, spans), lambda s: s["counted"] >= least))


def beyond(z: Column) -> Column:
    """Probability of a normal deviate above ``z``, by the logistic approximation."""
    return 1 / (1 + F.exp(F.least(F.lit(600.0), 1.5976 * z + 0.07056 * z * z * z)))


def randomness(token: Column) -> Column:
    """How well the token passes for a random string of its encoding, from 1 down to 0.

    The encoding is the narrowest that fits the token. Three tests look at the
    characters' places in its alphabet: chi-squared over eight equal parts, the
    number of runs of one kind of character, and the correlation of neighbours.
    The result is the product of their probabilities, as names mostly fail more than one.
    """
    alphabet = F.lit(ENCODINGS[-1][2])
    for _, pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.rlike(token, F.lit(pattern)), F.lit(letters)).otherwise(alphabet)
    body = F.translate(F.rtrim(token, F.lit("=")), "-_", "+/")
    coded = let(alphabet, lambda a: F.transform(
        F.split(F.when(F.length(a) == 16, F.lower(body)).otherwise(body), ""), lambda c: (F.instr(a, c) - 0.5) / F.length(a)))
    total = lambda values: F.aggregate(values, F.lit(0.0), lambda sum_, v: sum_ + v)

    def tests(at: Column) -> Column:
        n = F.size(at).cast("double")
        chi = total(F.transform(F.sequence(F.lit(0), F.lit(7)), lambda part: F.pow(
            F.size(F.filter(at, lambda a: F.floor(a * 8) == part)) - n / 8, F.lit(2)) / (n / 8)))
        uneven = beyond((F.pow(chi / 7, F.lit(1 / 3)) - (1 - 2 / 63)) / (2 / 63) ** 0.5)
        # The parts of base64 that hold capitals, small letters, digits and signs; names change between them less than chance does.
        kind = lambda place: sum(((place > part).cast("int") for part in KINDS), F.lit(0))
        turns = F.size(F.filter(at, lambda a, i: (i > 0) & (kind(a) != kind(F.get(at, i - 1)))))
        runs = beyond(((n - 1) * CHANGES - turns) / F.sqrt((n - 1) * CHANGES * (1 - CHANGES)))
        middle = total(at) / n
        products = total(F.transform(at, lambda a, i: F.coalesce((a - middle) * (F.get(at, i + 1) - middle), F.lit(0.0))))
        squares = total(F.transform(at, lambda a: (a - middle) * (a - middle)))
        serial = 2 * beyond(F.abs(products / F.greatest(squares, F.lit(1e-9)) + 1 / n) * F.sqrt(n))
        return F.least(F.lit(1.0), uneven) * F.least(F.lit(1.0), runs) * F.least(F.lit(1.0), serial)

    return let(coded, tests)


def length_class(token: Column) -> Column:
    return sum(((F.length(token) >= bound).cast("int") for bound in LENGTH_CLASSES), F.lit(0))


def step(p_value: Column) -> Column:
    return F.floor(-F.log10(F.greatest(p_value, F.lit(1e-300))) * STEPS).cast("int")


def ordinary_names(spark: SparkSession, per_class: int) -> DataFrame:
    """Names as programs and paths have them, ``per_class`` for each length class: what a secret must not look like.

    Common words are joined by hyphens, underscores, slashes or capitals, and mostly end in a number.
    """
    draw = lambda *seed: F.pmod(F.xxhash64("id", *map(F.lit, seed)), F.lit(1 << 30))
    shortest = F.get(F.array(*map(F.lit, [LEAST, *LENGTH_CLASSES])), (F.col("id") % (len(LENGTH_CLASSES) + 1)).cast("int"))
    words = F.transform(F.sequence(F.lit(0), F.lit(24)), lambda i: F.get(
        F.array(*map(F.lit, WORDS)), F.pmod(F.xxhash64("id", i), F.lit(len(WORDS))).cast("int")))
    style = draw("style") % 4
    joined = (F.when(style == 0, F.array_join(words, "-")).when(style == 1, F.array_join(words, "_"))
              .when(style == 2, F.array_join(words, "/")).otherwise(F.array_join(F.transform(words, F.initcap), "")))
    number = F.when(draw("end") % 4 > 0, (draw("number") % 100_000).cast("string")).otherwise(F.lit(""))
    length = (shortest + draw("length") % (1 + F.floor(shortest / 6))).cast("int")
    name = F.concat(F.substring(joined, F.lit(1), length - F.length(number)), number)
    return spark.range(per_class * (len(LENGTH_CLASSES) + 1)).select(name.alias("token"))


def report_limits(tokens: DataFrame, names: DataFrame, false_reports: float) -> dict[int, int]:
    """Per length class, the step of the probabilities below which tokens are reported as secrets.

    The rule of Benjamini and Hochberg against ordinary names: if all tokens were
    such names, as many of them would pass the limit as the share of ``names``
    that does. The limit is the widest at which these are at most the share
    ``false_reports`` of the tokens that pass. Both tables hold ``length_class,
    step``; only counts per step are compared, and one row per class returns to the driver.
    """
    counts = (tokens.withColumn("found", F.lit(1)).unionByName(names.withColumn("found", F.lit(0)))
              .groupBy("length_class", "step").agg(F.sum("found").alias("tokens"), F.sum(1 - F.col("found")).alias("names")))
    whole = Window.partitionBy("length_class")
    passing = whole.orderBy("step")
    share = (F.sum("names").over(passing) + 1) / (F.sum("names").over(whole) + 1)
    held = counts.withColumn("expected", share * F.sum("tokens").over(whole)).withColumn("reported", F.sum("tokens").over(passing))
    wide = held.filter(F.col("expected") <= false_reports * F.col("reported"))
    return {row[0]: row[1] + 1 for row in wide.groupBy("length_class").agg(F.max("step")).collect()}


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_reports: float = 0.05,
                 names_per_class: int = 10_000) -> DataFrame:
    """Spans of every text that hold a secret: ``doc_id`` and ``spans``, an array of ``start, order, stop, kind, token``.

    Passwords and keys in assignments, access key ids and long hex strings are
    found by form. Any other token of 20 or more characters is reported with the
    kind ``random`` if it looks more random than ordinary names of its length do,
    so that at most the share ``false_reports`` of these is expected to be ordinary.
    One that overlaps a span found by form is left out.

    Spans are ordered by start. Null and empty texts have an empty array. The
    limits come from the tokens of all rows; repeated rows get equal spans. An
    empty table gives an empty result.
    """
    texts = id_and_text(docs, id_col, text_col)
    none = F.array().cast("array<struct<start:int,order:int,stop:int,kind:string,token:string,counted:int>>")
    formed = F.concat(*[F.coalesce(matches(F.col("text"), *form), none) for form in FORMS])
    spans = texts.select("doc_id", formed.alias("formed"), F.coalesce(matches(F.col("text"), "random", TOKEN), none).alias("tokens"))
    free = lambda span: ~F.exists("formed", lambda f: (f["start"] < span["stop"]) & (span["start"] < f["stop"]))
    graded = lambda tokens: tokens.select(length_class(F.col("token")).alias("length_class"), step(randomness(F.col("token"))).alias("step"))
    unclaimed = spans.filter(F.size("tokens") > 0).select(F.explode(F.filter("tokens", free)["token"]).alias("token"))
    limits = report_limits(graded(unclaimed), graded(ordinary_names(docs.sparkSession, names_per_class)), false_reports)

    def random(span: Column) -> Column:
        bound = F.lit(-1)
        for number, least in limits.items():
            bound = F.when(length_class(span["token"]) == number, F.lit(least)).otherwise(bound)
        return free(span) & (step(randomness(span["token"])) < bound)

    return spans.select("doc_id", F.transform(F.array_sort(F.concat("formed", F.filter("tokens", random))), lambda s: F.struct(
        s["start"], s["order"], s["stop"], s["kind"], s["token"])).alias("spans"))

"""Search for secrets by known forms and by tests of randomness.

Long runs of encoding characters are tested for the marks of random bytes:
even use of the alphabet of the inferred encoding, the number of runs in its
lower and upper half, and the correlation of neighbours. Runs are dismissed as
ordinary text where the tests reject randomness, at a rate of false dismissals
that is controlled for each encoding and class of length apart, since short
runs say less. All of it is plain column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Kind, pattern, group whose length counts, and the least length. A hex run or
# access key that is too short holds no longer one, so its length stands in
# the pattern; a short assignment can hide another and is dropped afterwards.
KINDS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
RUN = r"[A-Za-z0-9+/_-]{20,}"
ALPHABETS = {  # encoding: the form of its runs and its characters in order
    "hex": (r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    "base32": (r"^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64": (r"", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
BINS_PER_E = 8  # bins of the logarithm of p
LAST_BIN = 400


def find_spans(text: Column, pattern: str, group: int = 0, min_chars: int = 0) -> Column:
    """Start, end and text of the matches, left to right, in code points.

    The text between matches and the matches themselves are counted up, so
    both come from the same search.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    counted = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("match"), counted.alias("counted"))
    none = F.array().cast("array<struct<start: int, end: int, match: string, n: int>>")
    spans = F.aggregate(
        F.filter(parts, lambda p: p["match"].isNotNull()), F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda done, p: F.struct(
            (done["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("at"),
            F.concat(done["spans"], F.array(F.struct(
                (done["at"] + F.length(p["gap"])).alias("start"),
                (done["at"] + F.length(p["gap"]) + F.length(p["match"])).alias("end"),
                p["match"].alias("match"), F.length(p["counted"]).alias("n")))).alias("spans")),
        lambda done: F.filter(done["spans"], lambda s: s["n"] >= min_chars))
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _tail(z: Column) -> Column:
    """Chance of a normal value above ``z``, within 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(600.0))))


def randomness(run: Column, encoding: Column) -> Column:
    """How likely random characters of the encoding look as uneven as ``run``.

    The least of the three tests' chances, times three.
    """
    size = F.create_map(*[x for e, (_, a) in ALPHABETS.items() for x in (F.lit(e), F.lit(len(a)))])[encoding]
    order = F.create_map(*[x for e, (_, a) in ALPHABETS.items() for x in (F.lit(e), F.lit(a))])[encoding]
    plain = F.when(encoding == "hex", F.lower(run)).otherwise(F.translate(run, "-_", "+/"))
    chars = F.split(plain, "")

    def tests(values: Column, squares: Column, k: Column) -> Column:
        n = F.size(values).cast("double")
        evenness = _tail((k * squares / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n)))
        upper = F.transform(values, lambda v: (2 * v >= k).cast("int"))
        ones = F.aggregate(upper, F.lit(0), lambda a, b: a + b).cast("double")
        pairs = F.arrays_zip(F.slice(values, 1, F.size(values) - 1).alias("a"), F.slice(values, 2, F.size(values)).alias("b"))
        changes = F.size(F.filter(pairs, lambda p: (2 * p["a"] >= k) != (2 * p["b"] >= k)))
        expected = 2 * ones * (n - ones) / n
        runs = F.when(expected * (expected - 1) > 0,
                      2 * _tail(F.abs(changes - expected) / F.sqrt(expected * (expected - 1) / (n - 1)))).otherwise(0.0)
        mean = F.aggregate(values, F.lit(0.0), lambda a, v: a + v) / n
        spread = F.aggregate(values, F.lit(0.0), lambda a, v: a + (v - mean) * (v - mean))
        together = F.aggregate(pairs, F.lit(0.0), lambda a, p: a + (p["a"] - mean) * (p["b"] - mean))
        serial = F.when(spread > 0, 2 * _tail(F.abs(together / spread + 1 / n) * F.sqrt(n))).otherwise(0.0)
        return F.least(3 * F.least(evenness, runs, serial), F.lit(1.0))

    values = F.transform(chars, lambda c: F.call_function("instr", order, c) - 1)
    squares = F.aggregate(F.array_distinct(chars), F.lit(0.0),
                          lambda a, c: a + F.pow(F.length(plain) - F.length(F.replace(plain, c, F.lit(""))), F.lit(2)))
    # Bound once each, so that the tests do not repeat their making.
    bound = F.array(F.struct(values.alias("v"), squares.alias("s"), size.alias("k")))
    return F.transform(bound, lambda b: tests(b["v"], b["s"], b["k"]))[0]


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 false_dismissals: float = 0.05) -> DataFrame:
    """One row per document: its id and ``spans``, an array of kind, start,
    end (exclusive, in code points) sorted by start, then kind.

    Kinds are those of ``KINDS`` and ``random``, a run outside the others for
    which randomness could not be rejected. Of the random runs of an encoding
    and class of length (each twice as long as the one before), a share of
    ``false_dismissals`` among the dismissed is expected at most. Runs of
    digits alone are numbers, not secrets. A null text has no spans; repeated
    rows each give a row.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))

    def marked(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    known = F.concat(*[marked(find_spans(text, pattern, group, least), kind)
                       for kind, (_, pattern, group, least) in enumerate(KINDS)])
    encoding = lambda run: F.when(run.rlike(ALPHABETS["hex"][0]), "hex").when(
        run.rlike(ALPHABETS["base32"][0]), "base32").otherwise("base64")
    runs = F.transform(
        F.filter(find_spans(text, RUN), lambda s: ~s["match"].rlike("^[0-9]+$")),
        lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                           F.concat_ws("-", encoding(s["match"]), F.floor(F.log2(s["n"])).cast("string")).alias("class"),
                           F.least(F.floor(-F.log(randomness(s["match"], encoding(s["match"]))) * BINS_PER_E), F.lit(LAST_BIN))
                           .cast("int").alias("bin")))
    scanned = docs.select(F.col(id_col), known.alias("known"), runs.alias("runs")).checkpoint()

    # Runs are dismissed from the least bin on at which the chance of the bin
    # is below the allowed share of the runs that it and later bins hold.
    bins = scanned.select(F.inline("runs")).groupBy("class", "bin").agg(F.count(F.lit(1)).alias("n"))
    by_class = Window.partitionBy("class")
    limits = (bins.withColumn("beyond", F.sum("n").over(by_class.orderBy(F.desc("bin"))))
              .withColumn("all", F.sum("n").over(by_class))
              .where(F.exp(-F.col("bin") / BINS_PER_E) <= false_dismissals * F.col("beyond") / F.col("all"))
              .groupBy("class").agg(F.min("bin").alias("limit")))
    # One map with an entry for each encoding and class of length.
    table = limits.agg(F.map_from_entries(F.collect_list(F.struct("class", "limit"))).alias("limits"))
    open_runs = F.filter("runs", lambda r: (r["bin"] < F.coalesce(F.col("limits")[r["class"]], F.lit(LAST_BIN + 1)))
                         & ~F.exists("known", lambda k: (k["start"] < r["end"]) & (r["start"] < k["end"])))
    spans = F.array_sort(F.concat("known", marked(open_runs, len(KINDS))))
    names = F.array(*[F.lit(k[0]) for k in KINDS], F.lit("random"))
    return scanned.join(F.broadcast(table)).select(id_col, F.transform(spans, lambda s: F.struct(
        names[s["kind"]].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))

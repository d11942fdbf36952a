"""Secrets in texts: known credential shapes, and strings too random to be words."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# kind: (pattern, pattern that the match's end must fit to count)
KNOWN = {
    "assign": (r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""[A-Za-z0-9+/_.=-]+""",
               r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
               r"""[A-Za-z0-9+/_.=-]{6}"""),
    "access": (r"AKIA[A-Z0-9]{16,}", r"^.{20}"),
    "hex": (r"[0-9a-f]{24,}", r"^.{24}"),
}
TOKEN = (r"[A-Za-z0-9+/_=-]{20,}", r"^.{20}")
# What a text must contain to hold any span at all.
ANY = (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]|AKIA[A-Z0-9]{16}"""
       r"""|(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20}""")
HEX = "0123456789abcdef"
BASE32 = "abcdefghijklmnopqrstuvwxyz234567"
BASE36 = "0123456789abcdefghijklmnopqrstuvwxyz"
BASE62 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"


def _matches(texts: DataFrame, kind: str, pattern: str, whole: str) -> DataFrame:
    """(doc, kind, begin, stop, found): leftmost non-overlapping matches that fit `whole`.

    The text between matches comes from splitting at the same pattern, so the running sum
    of both lengths gives each match's place in code points.
    """
    pairs = texts.select("doc", F.posexplode(F.arrays_zip(
        F.split("body", pattern, -1).alias("gap"),
        F.regexp_extract_all("body", F.lit(pattern), F.lit(0)).alias("found"))).alias("i", "pair"))
    up_to = Window.partitionBy("doc").orderBy("i")
    size = F.length("pair.gap") + F.coalesce(F.length("pair.found"), F.lit(0))
    stop = F.sum(size).over(up_to)
    return (pairs.select("doc", F.lit(kind).alias("kind"),
                         (stop - F.length("pair.found")).alias("begin"), stop.alias("stop"),
                         F.col("pair.found").alias("found"))
            .filter(F.col("found").rlike(whole)))


def _upper_tail(z: Column) -> Column:
    """The chance of a standard normal above z, by the logistic form of its polynomial."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z)))


def randomness(tokens: DataFrame) -> DataFrame:
    """Add `p_value` to tokens: how well `found` fits independent, uniform characters.

    The encoding is the smallest of hexadecimal, base32, base36, base62 and base64 whose
    alphabet holds the token; the first three come in either case, but not mixed. Three tests run on the characters' places in it: chi-squared for equal use of the
    alphabet, the number of runs above and below its middle, and the correlation of
    neighbours. The p-value is three times the smallest, one at most.
    """
    body = F.regexp_replace("found", "=+$", "")
    upper, lower = F.upper("found") == F.col("found"), F.lower("found") == F.col("found")
    one_case = upper | lower
    alphabet = (F.when(one_case & body.rlike("^[0-9A-Fa-f]+$"), F.lit(HEX))
                .when(one_case & body.rlike("^[A-Za-z2-7]+$"), F.lit(BASE32))
                .when(one_case & body.rlike("^[0-9A-Za-z]+$"), F.lit(BASE36))
                .when(body.rlike("^[0-9A-Za-z]+$"), F.lit(BASE62)).otherwise(F.lit(BASE64)))
    t = tokens.withColumn("alphabet", alphabet).withColumn(
        "chars", F.when(F.length("alphabet") <= 36, F.lower(body)).otherwise(body)).withColumn(
        "n", F.length("chars").cast("double")).withColumn(
        "size", F.when(F.length("alphabet") > 64, 64).otherwise(F.length("alphabet")).cast("double"))
    t = t.withColumn("at", F.expr("transform(split(chars, ''), c -> cast(instr(alphabet, c) - 1 as double))"))
    same = F.expr("aggregate(array_distinct(at), 0D, (s, x) -> s + pow(size(filter(at, y -> y = x)), 2))")
    mean = F.expr("aggregate(at, 0D, (s, x) -> s + x)") / F.col("n")
    t = t.withColumn("chi", F.col("size") / F.col("n") * same - F.col("n")).withColumn("mean", mean)
    t = t.withColumn("off", F.expr("transform(at, x -> x - mean)")).withColumn(
        "next", F.expr("slice(off, 2, greatest(0, size(off) - 1))"))
    runs = F.expr("1 + aggregate(zip_with(slice(at, 1, greatest(0, size(at) - 1)), "
                  "slice(at, 2, greatest(0, size(at) - 1)), "
                  "(x, y) -> if((x >= size / 2) <> (y >= size / 2), 1D, 0D)), 0D, (s, x) -> s + x)")
    spread = F.expr("aggregate(off, 0D, (s, x) -> s + x * x)")
    lagged = F.expr("aggregate(zip_with(slice(off, 1, greatest(0, size(off) - 1)), next, "
                    "(x, y) -> x * y), 0D, (s, x) -> s + x)")
    free = F.col("size") - 1
    cube = 2 / (9 * free)
    chi_z = (F.pow(F.greatest(F.col("chi"), F.lit(0.0)) / free, F.lit(1 / 3)) - (1 - cube)) / F.sqrt(cube)
    runs_z = F.abs(runs - (F.col("n") + 1) / 2) / F.sqrt((F.col("n") - 1) / 4)
    serial_z = F.abs(F.when(spread > 0, lagged / spread).otherwise(1.0)) * F.sqrt("n")
    return t.withColumn("p_value", F.least(F.lit(1.0), 3 * F.least(
        _upper_tail(chi_z), 2 * _upper_tail(runs_z), 2 * _upper_tail(serial_z)))).select(
        *tokens.columns, "n", "size", "p_value")


def random_tokens(tokens: DataFrame, false_rejections: float = 0.05) -> DataFrame:
    """The tokens that pass as random, of those long enough to tell.

    Structured strings are the discoveries: within each encoding and doubling of length,
    tokens are rejected by the Benjamini-Hochberg rule, so at most `false_rejections` of the
    rejected ones are random strings. P-values are counted in bins of a twentieth of a power
    of ten, which makes the rule a table of counts, not a ranking of all tokens. A token
    must hold letters and digits: without either, a word or a number explains it.
    """
    binned = (randomness(tokens.filter(F.col("found").rlike("[A-Za-z]") & F.col("found").rlike("[0-9]")))
              .withColumn("band", F.concat_ws(":", "size", F.floor(F.log2("n"))))
              .withColumn("bin", F.floor(-20 * F.log10(F.greatest("p_value", F.lit(1e-15))))))
    counts = binned.groupBy("band", "bin").agg(F.count("*").alias("here"))
    by_band = Window.partitionBy("band")
    ranked = counts.select(
        "band", "bin", F.sum("here").over(by_band.orderBy(F.desc("bin"))).alias("rank"),
        F.sum("here").over(by_band).alias("all"))
    cut = (ranked.groupBy("band").agg(F.min(F.when(
        F.pow(F.lit(10.0), -F.col("bin") / 20) * F.col("all") <= false_rejections * F.col("rank"),
        F.col("bin"))).alias("cut")))
    return binned.join(F.broadcast(cut), "band").filter("cut is null or bin < cut")


def find_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, spans) for every row: array of (begin, kind_order, kind, stop) by place.

    Known shapes are always reported; strings of 20 characters and more that pass the
    randomness tests are added as kind `random` where no known span overlaps them. Positions
    are code points, the end exclusive. Null and empty texts have no spans. Only texts that
    hold a candidate are shuffled, once each if rows repeat.
    """
    doc = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("hash"))
    texts = docs.filter(F.col(text).rlike(ANY)).select(doc.alias("doc"), F.col(text).alias("body")).distinct()
    known = reduce(DataFrame.union, [_matches(texts, k, *p) for k, p in KNOWN.items()])
    order = F.expr(" ".join(["case kind", *(f"when '{k}' then {i}" for i, k in enumerate(KNOWN)),
                             f"else {len(KNOWN)} end"]))
    shape = lambda rows: rows.select("doc", F.struct(
        "begin", order.alias("kind_order"), "kind", "stop").alias("span"))
    extra = shape(random_tokens(_matches(texts, "random", *TOKEN)))
    spans = (shape(known).union(extra).groupBy("doc").agg(F.sort_array(F.collect_list("span")).alias("s"))
             .select("doc", F.expr("filter(s, x -> x.kind <> 'random' or not exists(s, y -> "
                                   "y.kind <> 'random' and y.begin < x.stop and x.begin < y.stop))")
                     .alias("spans")))
    none = F.expr("cast(array() as array<struct<begin:bigint,kind_order:int,kind:string,stop:bigint>>)")
    left = docs.select(F.col(key), doc.alias("at"))
    return left.join(spans, left["at"].eqNullSafe(spans["doc"]), "left").select(
        key, F.coalesce("spans", none).alias("spans"))

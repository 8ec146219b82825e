"""Finding credentials in text: fixed patterns, and random-looking strings.

Runs on Spark's own functions only. Strings that no pattern names are judged by
a battery of randomness tests. The tests ask how well a string fits uniformly
random characters of its encoding. The same tests on made-up identifiers tell how
often ordinary names fit as well. From this the Benjamini-Hochberg rule finds the
fit from which strings are reported, so that at most ``alpha`` of the reported
ones are expected to be ordinary names. Each length band has a limit of its own,
because long strings give the tests far more power than short ones.
"""

from __future__ import annotations

import string

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.words import read_table
from netvigil.session import materialize

#: Kinds in the order in which spans at the same place are listed.
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_VALUE = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
MIN_ASSIGNED = 12
#: Runs of encoded-looking characters, long enough for the tests to tell anything.
ENCODED = r"[A-Za-z0-9+/_=-]{20,}"
#: Letters from frequent to rare in English, so that ordinary names crowd into few cells of an alphabet.
LETTERS = "etaoinsrlcudpmhgbfywkvxzjq"
#: Encodings from narrow to wide: (pattern that the whole string matches, its alphabet).
ENCODINGS = [
    (r"^[0-9A-F]+$", string.digits + "ABCDEF"),
    (r"^[A-Z2-7]+=*$", LETTERS.upper() + "234567"),
    (r"^[A-Za-z0-9]+$", LETTERS + string.digits + LETTERS.upper()),
    (r"^[A-Za-z0-9+/]+=*$", LETTERS + string.digits + "+/" + LETTERS.upper()),
    (r"^[A-Za-z0-9_-]+=*$", LETTERS + string.digits + "-_" + LETTERS.upper()),
]
#: Words that names in code, paths and links are often made of.
NAME_WORDS = (
    "account action address admin api app archive array background batch block border buffer build button cache check class "
    "client code color column config connection content control count create current data date default delete device display "
    "document download edit element email error event export field file filter folder font format get group handler header "
    "height history image import index info input item key label language last layout level library link list load local log "
    "main manager map max menu message method mode model module name network new next node number object option order output "
    "package page parent path photo play policy position post preview print process product profile project property query "
    "read record region remove report request reset result role root save screen search section select send server service "
    "session set size source start state status step store string style system table target task template test text time "
    "title token top total track type update upload url user util value version video view web width window word work write"
).split()
NAMES_PER_BAND = 2000
#: Lower ends of the length bands within which discoveries are controlled.
BANDS = (20, 28, 40, 64)
ALPHA = 0.05
_CELLS = 5
_STEPS = 40  # histogram steps per power of ten of p


def _spans(text: Column, pattern: str, kind: int) -> Column:
    """Leftmost, non-overlapping matches as array<struct<start, kind, end, value>>.

    Positions follow from the lengths of the matches and of the text between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    lengths = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), found.alias("value"))
    empty = F.expr("struct(0 as at, cast(array() as array<struct<start:int,kind:int,end:int,value:string>>) as spans)")

    def add(done: Column, part: Column) -> Column:
        start = done["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(start.alias("start"), F.lit(kind).alias("kind"), end.alias("end"), part["value"].alias("value"))
        return F.when(part["value"].isNull(), done).otherwise(F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans")))

    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(lengths, empty, add, lambda x: x["spans"])).otherwise(empty["spans"])


def _tail(z: Column) -> Column:
    """Two-sided normal tail probability, by a logistic approximation."""
    z = F.abs(z)
    return F.least(F.lit(1.0), 2 / (1 + F.exp(F.least(F.lit(700.0), 1.5976 * z + 0.07056 * z * z * z))))


def _places(value: Column) -> Column:
    """Each character's place in the alphabet of the inferred encoding, scaled to 0..1."""
    alphabet = F.lit(ENCODINGS[-1][1])
    for pattern, letters in reversed(ENCODINGS[:-1]):
        alphabet = F.when(F.regexp_like(value, F.lit(pattern)), F.lit(letters)).otherwise(alphabet)
    places = F.transform(F.split(F.rtrim(value, F.lit("=")), ""), lambda c: (F.instr(alphabet, c) - 0.5) / F.length(alphabet))
    return F.filter(places, lambda x: x > 0)


def _sum(values: Column, term) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + term(x))


def _uniformity(places: Column) -> Column:
    """Chi-squared test that the alphabet's equal cells are used equally (four degrees of freedom)."""
    n = F.size(places)
    cells = F.transform(F.sequence(F.lit(0), F.lit(_CELLS - 1)), lambda cell: F.size(F.filter(places, lambda x: F.floor(x * _CELLS) == cell)).cast("double"))
    half = _sum(cells, lambda c: c * c) * _CELLS / n / 2 - n / 2
    return F.exp(-half) * (1 + half)


def _runs(places: Column) -> Column:
    """Wald-Wolfowitz test on runs of characters from either half of the alphabet."""
    n = F.size(places)
    upper = _sum(places, lambda x: (x > 0.5).cast("double"))
    pairs = F.arrays_zip(F.slice(places, F.lit(1), n - 1).alias("a"), F.slice(places, F.lit(2), n - 1).alias("b"))
    runs = 1 + _sum(pairs, lambda p: ((p["a"] > 0.5) != (p["b"] > 0.5)).cast("double"))
    both = 2 * upper * (n - upper)
    spread = both * (both - n) / (F.lit(1.0) * n * n * (n - 1))
    return F.when(spread <= 0, F.lit(1e-12)).otherwise(_tail((runs - both / n - 1) / F.sqrt(F.greatest(spread, F.lit(1e-9)))))


def _serial(places: Column) -> Column:
    """Test of the correlation between neighbouring characters, uniform under randomness."""
    n = F.size(places)
    pairs = F.arrays_zip(F.slice(places, F.lit(1), n - 1).alias("a"), F.slice(places, F.lit(2), n - 1).alias("b"))
    return _tail(_sum(pairs, lambda p: (p["a"] - 0.5) * (p["b"] - 0.5)) * 12 / F.sqrt(n - 1.0))


def _with_tests(found: Column) -> Column:
    """Replace each candidate's value by ``p``, the battery's combined probability (Fisher's method)."""
    placed = F.transform(found, lambda x: F.struct(x["start"], x["kind"], x["end"], _places(x["value"]).alias("places")))
    tested = F.transform(placed, lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"),
        (-sum(F.log(F.greatest(test(x["places"]), F.lit(1e-100))) for test in (_uniformity, _runs, _serial))).alias("half")))
    return F.transform(tested, lambda x: F.struct(
        x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end"),
        (F.exp(-x["half"]) * (1 + x["half"] + x["half"] * x["half"] / 2)).alias("p")))


def _band(length: Column) -> Column:
    return sum((length >= low).cast("int") for low in BANDS) - 1


def ordinary_names(spark: SparkSession) -> DataFrame:
    """``value``: made-up identifiers with a number at the end, equally many for each length band.

    They join common words as code, paths and links do, and are the same in every run.
    """
    draw = lambda of, part: F.pmod(F.xxhash64("id", F.lit(part)), F.lit(of))
    band = (F.col("id") % len(BANDS) + 1).cast("int")
    low, high = (F.element_at(F.lit(list(ends)), band) for ends in (BANDS, (*BANDS[1:], 2 * BANDS[-1])))
    made = spark.range(0, NAMES_PER_BAND * len(BANDS), 1, 8).select(
        "id", draw(6, "form").alias("form"), F.substring(F.abs(F.xxhash64("id")).cast("string"), F.lit(1), 1 + draw(6, "digits").cast("int")).alias("number"),
        (low + F.pmod(F.xxhash64("id", F.lit("length")), high - low)).cast("int").alias("length"))
    word = lambda i: F.element_at(F.lit(NAME_WORDS), (F.pmod(F.xxhash64("id", i), F.lit(len(NAME_WORDS))) + 1).cast("int"))
    styled = F.transform(F.sequence(F.lit(1), F.lit(BANDS[-1] // 2)), lambda i: F.when(F.col("form") < 2, F.initcap(word(i))).when(F.col("form") == 3, F.upper(word(i))).otherwise(word(i)))
    joined = F.call_function("concat_ws", F.element_at(F.lit(["", "", "_", "_", "-", "/"]), (F.col("form") + 1).cast("int")), styled)
    return made.select(F.concat(F.substring(joined, F.lit(1), F.col("length") - F.length("number")), "number").alias("value"))


def _fit_counts(tested: DataFrame) -> dict[int, np.ndarray]:
    """Per length band, how many of the strings (array ``tested``) have each step of p, best fit first."""
    each = tested.select(F.explode("tested").alias("x"))
    step = F.least(F.lit(100 * _STEPS), F.floor(-F.log10(F.greatest("x.p", F.lit(1e-100))) * _STEPS)).cast("int")
    counts = {i: np.zeros(100 * _STEPS + 1, np.int64) for i in range(len(BANDS))}
    for row in each.groupBy(_band(F.col("x.end") - F.col("x.start")).alias("band"), step.alias("step")).count().collect():
        counts[row["band"]][row["step"]] = row["count"]
    return counts


def report_limits(tested: DataFrame, alpha: float) -> list[float]:
    """Per length band, the p above which a string is reported; 1 where none can be.

    Strings are counted in steps of p, so that the driver gets a small table
    whatever the corpus holds.
    """
    span = F.struct(F.lit(0).alias("start"), F.lit(3).alias("kind"), F.length("value").alias("end"), "value")
    names = _fit_counts(ordinary_names(tested.sparkSession).select(_with_tests(F.array(span)).alias("tested")))
    limits = []
    for band, counts in _fit_counts(tested).items():
        as_good = (1 + names[band].cumsum()) / (1 + names[band].sum())  # chance that an ordinary name fits so well
        allowed = np.flatnonzero((counts > 0) & (as_good * counts.sum() <= alpha * counts.cumsum()))
        limits.append(10.0 ** (-(int(allowed[-1]) + 1) / _STEPS) if len(allowed) else 1.0)
    return limits


def find_secrets(documents: DataFrame, *, alpha: float = ALPHA) -> DataFrame:
    """``doc_id`` and four arrays of spans per document: assign, access, hex, random.

    Spans are structs with start, kind and end in code points, end exclusive.
    assign is a credential word with a value of 12 or more characters, access a
    cloud access key, hex a run of 16 or more hexadecimal digits, and random a
    string of letters and digits outside those that looks random; at most ``alpha``
    of these are expected to be ordinary names.
    A null text has no spans; repeated rows each give a row.
    """
    text = F.coalesce("text", F.lit(""))
    scanned = documents.select(
        "doc_id",
        F.filter(_spans(text, ASSIGN, 0), lambda x: F.length(F.regexp_replace(x["value"], F.lit(ASSIGNED_VALUE), F.lit(""))) >= MIN_ASSIGNED).alias("assign"),
        _spans(text, ACCESS, 1).alias("access"),
        _spans(text, HEX, 2).alias("hex"),
        F.filter(_spans(text, ENCODED, 3), lambda x: F.regexp_like(x["value"], F.lit("[0-9]")) & F.regexp_like(x["value"], F.lit("[A-Za-z]"))).alias("other"),
    )
    known = F.concat("assign", "access", "hex")
    free = F.filter("other", lambda x: ~F.exists(known, lambda k: (k["start"] < x["end"]) & (x["start"] < k["end"])))
    bare = lambda spans: F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["kind"].alias("kind"), x["end"].alias("end")))
    tested = materialize(scanned.select("doc_id", *(bare(k).alias(k) for k in ("assign", "access", "hex")), _with_tests(free).alias("tested")))
    limits = F.array(*map(F.lit, report_limits(tested, alpha)))
    passes = lambda x: x["p"] > F.element_at(limits, _band(x["end"] - x["start"]) + 1)
    return tested.select("doc_id", "assign", "access", "hex", bare(F.filter("tested", passes)).alias("random"))


def _listed(spans: Column) -> Column:
    """Spans as comma-joined kind:start:end, by start, then kind."""
    names = F.array(*map(F.lit, ("assign", "access", "hex", "random")))
    return F.array_join(F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.element_at(names, x["kind"] + 1), x["start"], x["end"])), ",")


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the secrets in every document of the corpus."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    return found.select(
        "doc_id",
        *(F.size(k).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(_listed(F.concat("assign", "access", "hex")).cast("binary"), 256).alias("base_sha256"),
        _listed(F.concat("assign", "access", "hex", "random")).alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )

"""Find credentials in texts: known forms, and strings too random to be words.

Known forms are matched by pattern.  Any other long string is searched with a
sliding window, whose Shannon entropy is kept up to date from the counts of the
character that enters and the one that leaves.  How much entropy is suspicious
depends on the class of characters that the string uses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.text import table

#: Kind, pattern, the group that must be long enough, and its least length.
KNOWN_FORMS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
#: Long strings that mix letters and digits.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[0-9+/_=-]*[A-Za-z])[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
SPAN = "struct<start:int,rank:int,kind:string,end:int,match:string>"
#: How long a list may grow within a fold.
PORTION = 300
#: Character classes, narrowest first, and the bits per character from which a window is suspicious.
CLASSES = (("[0-9a-f]+", 3.1), ("[0-9A-F]+", 3.1), ("[0-9a-z_-]+", 3.7), (".+", 3.8))
#: Strings below this length have few windows, so random ones may miss those bits.  They need fewer
#: by ``EASED`` if letters and digits change places at least ``CHANGES`` times, as they seldom do in names.
SHORT, CHANGES, EASED = 32, 5, 0.4
CHANGE = "[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])"
#: Candidates that are no secrets as a whole: ids in dashed groups, and the key that AWS shows in its manuals.
ALLOWED = r"^(?:[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|wJalrXUtnFEMI/K7MDENG/[A-Za-z]+EXAMPLEKEY)$"
#: A part between slashes or equals signs that says it is an example.
EXAMPLE = r"(?<![^/=])[^/=]*?(?i:example|sample|placeholder|x{6})[^/=]*+"
#: Words as paths have them, alone or joined.  Random letters change between upper and lower case too often.
NAME = "(?:[A-Z]?[a-z_-]{2,}+){1,4}"
#: Two names in a row make a path, whose names are no secrets; its other parts may be.
PATH, PATH_NAME = f"(?:/{NAME}){{2}}", f"(?<![^/]){NAME}(?![^/])"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the numbers what all before it combine to, starting from 0.

    A fold copies its state at every step, so a list must not grow in it for
    long: portions are combined first, and then the numbers within each.
    """
    def listed(numbers: Column, start: Column) -> Column:
        state = F.struct(start.alias("at"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(numbers, state, lambda s, x: F.struct(combine(s["at"], x).alias("at"), F.concat(s["before"], F.array(s["at"])).alias("before")),
                           lambda s: s["before"])

    def in_portions(all_values: Column) -> Column:
        last = F.floor((F.size(all_values) - 1) / PORTION).cast("int")
        portions = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: F.slice(all_values, i * PORTION + 1, F.lit(PORTION)))
        combined = F.transform(portions, lambda p: F.aggregate(p, F.lit(0), combine))
        return F.flatten(F.zip_with(portions, listed(combined, F.lit(0)), listed))

    # A one-element array lets the numbers be named and computed once.
    return F.flatten(F.transform(F.array(values), in_portions))


def find_spans(text: Column, kind: str, rank: int, pattern: str, group: int, least: int) -> Column:
    """All matches as structs of start, rank, kind, end and match, in code points.

    The pieces between matches and the matches themselves make up the text, so
    their lengths give the places.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    checked = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else found
    gaps = F.transform(F.split(text, pattern, -1), lambda gap: F.length(gap))
    lengths = F.zip_with(gaps, found, lambda gap, match: gap + F.coalesce(F.length(match), F.lit(0)))
    parts = F.arrays_zip(running(lengths, lambda a, b: a + b).alias("before"), gaps.alias("gap"), found.alias("match"), checked.alias("checked"))

    def span(part: Column) -> Column:
        start = part["before"] + part["gap"]
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        (start + F.length(part["match"])).alias("end"), part["match"].alias("match"))

    spans = F.transform(F.filter(parts, lambda part: F.length(part["checked"]) >= least), span).cast(f"array<{SPAN}>")
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(f"array<{SPAN}>"))


def clear_of(candidates: Column, known: Column) -> Column:
    """The candidates that no known span touches; candidates never overlap each other.

    In order of places, a known span that reaches into a candidate either begins
    before it, or comes next.
    """
    def chosen(spans: Column) -> Column:
        def is_known(span: Column) -> Column:
            return span["rank"] < len(KNOWN_FORMS)

        reached = running(F.transform(spans, lambda s: F.when(is_known(s), s["end"]).otherwise(0)), lambda a, b: F.greatest(a, b))
        following = F.slice(F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.lit(2**31 - 1))), F.lit(2), F.size(spans))
        placed = F.arrays_zip(spans.alias("span"), reached.alias("reached"), following.alias("next"))
        clear = F.filter(placed, lambda p: ~is_known(p["span"]) & (p["reached"] <= p["span"]["start"]) & (p["next"] >= p["span"]["end"]))
        return F.transform(clear, lambda p: p["span"])

    return F.flatten(F.transform(F.array(F.array_sort(F.concat(known, candidates))), chosen))


def highest_entropy(string: Column) -> Column:
    """The highest Shannon entropy, in bits per character, of any window of a string.

    With c the count of each character, a window of W characters has the entropy
    log W - sum(c log c) / W.  Each step changes two counts and their terms.
    """
    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))

    def step(state: Column, i: Column) -> Column:
        enters, leaves = i["enters"], i["leaves"]
        more = F.element_at(state["counts"], enters)
        less = F.when(leaves > 0, F.element_at(state["counts"], F.greatest(leaves, F.lit(1)))).otherwise(F.lit(0))
        change = F.when(enters == leaves, F.lit(0.0)).otherwise(term(more + 1) - term(more) + term(less - 1) - term(less))
        total, filled = state["total"] + change, state["filled"] + 1
        counts = F.transform(state["counts"], lambda c, j: c + (j + 1 == enters).cast("int") - (j + 1 == leaves).cast("int"))
        best = F.when(filled >= WINDOW, F.greatest(state["best"], F.log2(F.lit(WINDOW)) - total / WINDOW)).otherwise(state["best"])
        return F.struct(counts.alias("counts"), total.alias("total"), best.alias("best"), F.least(filled, F.lit(WINDOW)).alias("filled"))

    # Every character as its number, once when it enters the window and once when it leaves.
    places = F.transform(F.regexp_extract_all(string, F.lit("."), F.lit(0)), lambda c: F.call_function("instr", F.lit(ALPHABET), c))
    left = F.slice(F.concat(F.array_repeat(F.lit(0), WINDOW), places), F.lit(1), F.length(string))
    empty = F.struct(F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"), F.lit(0.0).alias("total"), F.lit(0.0).alias("best"),
                     F.lit(0).alias("filled"))
    return F.aggregate(F.arrays_zip(places.alias("enters"), left.alias("leaves")), empty, step, lambda state: state["best"])


def unexplained(string: Column) -> Column:
    """The parts of a candidate that are long and mixed enough without what is allowed in it."""
    rest = F.regexp_replace(string, EXAMPLE, " ")
    rest = F.when(rest.rlike(PATH), F.regexp_replace(rest, PATH_NAME, " ")).otherwise(rest)
    return F.when(string.rlike(ALLOWED), F.array().cast("array<string>")).otherwise(F.regexp_extract_all(rest, F.lit(CANDIDATE), F.lit(0)))


def is_suspicious(string: Column) -> Column:
    """Whether a string has a window too random for its characters, outside of what is allowed."""
    def is_random(part: Column) -> Column:
        needed = F.when(F.lit(False), F.lit(0.0))
        for characters, bits in CLASSES:
            needed = needed.when(part.rlike(f"^{characters}$"), F.lit(bits))
        mixed = (F.length(part) < SHORT) & (F.regexp_count(part, F.lit(CHANGE)) >= CHANGES)
        return highest_entropy(part) >= needed - F.when(mixed, EASED).otherwise(0.0)

    return F.exists(unexplained(string), is_random)


def find_secrets(docs: DataFrame) -> DataFrame:
    """Per row its id, ``known`` credentials and ``random`` strings outside of them.

    Both are arrays of structs in order of their places.  A null text has none.
    """
    text = F.coalesce("text", F.lit(""))
    known = [find_spans(text, kind, rank, *form).alias(kind) for rank, (kind, *form) in enumerate(KNOWN_FORMS)]
    found = docs.select("doc_id", *known, find_spans(text, "entropy", len(KNOWN_FORMS), CANDIDATE, 0, WINDOW).alias("candidates"))
    found = found.select("doc_id", F.array_sort(F.concat(*[kind for kind, *_ in KNOWN_FORMS])).alias("known"), "candidates")
    clear = F.when(F.size("known") == 0, F.col("candidates")).when(F.size("candidates") == 0, F.col("candidates")).otherwise(
        clear_of(F.col("candidates"), F.col("known")))
    return found.select("doc_id", "known", F.filter(clear, lambda c: is_suspicious(c["match"])).alias("random"))


def listed(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many credentials of each kind every stored document has, and where."""
    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(table(spark, data_dir, "documents")).select(
        "doc_id", *[count(kind) for kind, *_ in KNOWN_FORMS], F.sha2(listed(F.col("known")), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat("known", "random"))).alias("spans"), F.size("random").cast("long").alias("n_entropy"))

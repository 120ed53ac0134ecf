"""Personal data in texts: patterns of known kinds, and more found from their contexts.

Base kinds are e-mail addresses, IP addresses, card numbers and phone numbers. Their
matches are the seeds of a bootstrapped extraction. Numbers in any grouping and other
forms of addresses are possible identifiers. The words just before one, and the words
after it in its sentence, are its contexts. A context is scored by how many identifiers
in it are known to be of one kind, whatever their layout; the layout only decides which
kinds an identifier can be. What good contexts bring up counts as known in the next turn,
so that more contexts become good. In the end, the unseen identifiers in good contexts are
reported with the kind of the best one.

Everything here is a DataFrame expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.llm.common import saved

KINDS = ("email", "ip", "card", "phone")

#: Runs that cannot backtrack are possessive, and a run is only entered at its start, so
#: that long runs of digits or letters take time in proportion to their length.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?+[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_HEX = "[0-9A-Fa-f]{1,4}"
_DOTTED = r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.?[0-9])"
_ENDS = "(?![A-Za-z@_%])"
#: Possible identifiers: addresses with an ``@`` or ``[at]``, IP addresses of both versions,
#: and numbers with their groups. A long run of digits or an IP address is never a mere group.
IDENTIFIER = (
    r"(?<![A-Za-z0-9@._%+-])(?:"
    r"[A-Za-z0-9._%+-]++(?:@|\x20?[\[(]at[\])]\x20?)[A-Za-z0-9._-]++"
    rf"|(?:{_HEX}:){{1,7}}(?::{_HEX}){{1,6}}|(?:{_HEX}:){{7}}{_HEX}"
    rf"|{_DOTTED}|[0-9]{{12,}}+{_ENDS}"
    rf"|[+(]{{0,2}}[0-9]++{_ENDS}"
    rf"(?:[\x20()./-]{{1,3}}+(?!{_DOTTED}|[0-9]{{12}})[0-9]++{_ENDS})*+)")
TURNS = 3
#: Least score of a good context: three of four identifiers known, or four of eight.
MIN_SCORE = 1.0
#: Known identifiers beyond two to this power no longer raise a score, so that a context
#: needs a fifth of its identifiers known however common it is.
MOST_DOUBLINGS = 5.0
CONTEXT_CHARS = 40
#: Parts into which the identifiers of one context are dealt.
SPREAD = 16
FOUND_TYPE = "array<struct<kind:int,place:int,gap:int,before:string,after:string,match:string>>"


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(
        i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(places, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0))) % 10 == 0


def valid(kind: str, match: Column) -> Column:
    """Whether a match of a kind's pattern is of that kind."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.coalesce(
            p.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits).between(13, 19) & luhn_valid(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def found(text: Column, number: int, pattern: str, context: bool = False) -> Column:
    """All matches of a pattern in order, with the length of the text before each.

    With ``context`` also the end of the text before and the start of the text after it.
    """
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), lambda g: F.struct(
        F.length(g).alias("size"),
        (F.substring(g, -CONTEXT_CHARS, CONTEXT_CHARS) if context else F.lit("")).alias("end"),
        (F.substring(g, 1, CONTEXT_CHARS) if context else F.lit("")).alias("start")))
    rest = F.slice(gaps, F.lit(2), F.size(gaps))
    rows = F.transform(F.arrays_zip(hits.alias("m"), gaps.alias("g"), rest.alias("r")),
                       lambda z, i: F.struct(
        F.lit(number).alias("kind"), i.alias("place"), z["g"]["size"].alias("gap"),
        z["g"]["end"].alias("before"), z["r"]["start"].alias("after"), z["m"].alias("match")))
    return F.filter(rows, lambda r: r["match"].isNotNull())


def all_matches(docs: DataFrame) -> DataFrame:
    """A row per match of any pattern in ``docs`` (doc_id, text), with its position.

    Positions count code points. They are running sums within a document, taken after the
    matches have left their texts, so a text with very many matches costs no more each.
    Where identifiers follow each other without a word between, ``before`` is the text
    before the first.
    """
    text, none = F.col("text"), F.array().cast(FOUND_TYPE)
    digit = text.rlike("[0-9]")
    needs = [text.contains("@"), digit, digit, text.contains("+"), digit | text.rlike("@|at[\\])]")]
    parts = [F.when(need, found(text, n, p, n == len(KINDS)).cast(FOUND_TYPE)).otherwise(none)
             for n, (need, p) in enumerate(zip(needs, [*PATTERNS.values(), IDENTIFIER]))]
    rows = docs.select("doc_id", F.explode(F.concat(*parts)).alias("m")).select("doc_id", "m.*")
    so_far = Window.partitionBy("doc_id", "kind").orderBy("place").rowsBetween(
        Window.unboundedPreceding, 0)
    size = F.length("match")
    worded = F.when(F.col("before").rlike(r"\p{L}"), F.col("before"))
    return (rows.withColumn("end", F.sum(F.col("gap") + size).over(so_far).cast("int"))
            .withColumn("before", F.last(worded, ignorenulls=True).over(so_far))
            .select("doc_id", "kind", (F.col("end") - size).alias("start"), "end", "before",
                    "after", "match"))


def contexts(before: Column, after: Column) -> Column:
    """The contexts of an identifier: one and two words before it, two words after it."""
    def words(text: Column) -> Column:
        return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))

    left = words(before)
    right = words(F.regexp_extract(after, r"^[^.!?\n]*+", 0))
    parts = F.array(
        F.when(F.size(left) > 0, F.concat(F.element_at(left, -1), F.lit(" _"))),
        F.when(F.size(left) > 1, F.concat(F.array_join(F.slice(left, -2, 2), " "), F.lit(" _"))),
        F.when(F.size(right) > 1, F.concat(F.lit("_ "), F.array_join(F.slice(right, 1, 2), " "))))
    return F.array_compact(parts)


def can_be(word: Column, kind: Column) -> Column:
    """Whether an identifier's layout allows a kind."""
    digits = F.length(F.regexp_replace(word, "[^0-9]", ""))
    number = ~word.rlike("[A-Za-z@:]")
    return (F.when(kind == KINDS.index("email"), word.rlike(r"@|[\[(]at[\])]"))
            .when(kind == KINDS.index("ip"), word.contains(":"))
            .when(kind == KINDS.index("card"), number & digits.between(12, 19))
            .otherwise(number & digits.between(6, 15)))


def with_seeds(candidates: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``seed``, the kind of a known span that overlaps the candidate, or null.

    One pass over a document in text order finds the known span reaching furthest so far,
    and one in reverse order the next known span.
    """
    both = candidates.withColumn("later", F.lit(1)).unionByName(
        known.withColumn("later", F.lit(0)), allowMissingColumns=True)
    is_known = F.col("later") == 0
    ahead = Window.partitionBy("doc_id").orderBy("start", "later").rowsBetween(
        Window.unboundedPreceding, 0)
    back = Window.partitionBy("doc_id").orderBy(F.desc("start"), F.desc("later")).rowsBetween(
        Window.unboundedPreceding, 0)
    placed = both.select(
        "*", F.max(F.when(is_known, F.struct("end", "kind"))).over(ahead).alias("last"),
        F.min(F.when(is_known, F.struct("start", "kind"))).over(back).alias("next"))
    seed = (F.when(F.col("last.end") > F.col("start"), F.col("last.kind"))
            .when(F.col("next.start") < F.col("end"), F.col("next.kind")))
    return placed.where("later = 1").select(*candidates.columns, seed.alias("seed"))


def good_contexts(edges: DataFrame) -> DataFrame:
    """Contexts that mostly hold identifiers of one kind, with that kind and their score.

    ``edges`` has each ``context`` and ``word`` once, with the word's ``kind`` if known. The
    score is the share of words known to be of the kind times the logarithm of their number.
    """
    tops = F.array(*[F.struct(F.count_if(F.col("kind") == n).alias("known"), F.lit(n).alias("kind"))
                     for n in range(len(KINDS))])
    best = edges.groupBy("context").agg(F.array_max(tops).alias("top"),
                                        F.count(F.lit(1)).alias("words")).where("top.known > 0")
    score = F.col("top.known") / F.col("words") * F.least(F.log2("top.known"), F.lit(MOST_DOUBLINGS))
    return best.select("context", F.col("top.kind").alias("good_kind"), score.alias("score")).where(
        F.col("score") >= MIN_SCORE)


def brought_up(unseen: DataFrame, good: DataFrame) -> DataFrame:
    """Rows of ``unseen`` (context, word, ...) in a good context whose kind they can be.

    A common context's rows are dealt over several parts by their word.
    """
    part = F.pmod(F.xxhash64("word"), F.lit(SPREAD)).cast("int")
    parts = good.withColumn("part", F.explode(F.array(*[F.lit(n) for n in range(SPREAD)])))
    return unseen.withColumn("part", part).join(parts, ["context", "part"]).where(
        can_be(F.col("word"), F.col("good_kind")))


def discover(candidates: DataFrame, known: DataFrame, turns: int = TURNS) -> DataFrame:
    """Candidates that good contexts bring up and no known span covers, with their kind."""
    if turns < 1:
        raise ValueError("turns must be at least 1")
    marked = saved(with_seeds(candidates, known), "identifiers")
    placed = marked.withColumn("context", F.explode("contexts")).drop("contexts")
    edges = saved(placed.groupBy("context", "word").agg(F.min("seed").alias("kind")), "context_graph")
    best = F.max_by("good_kind", F.struct("score", "good_kind"))
    for _ in range(turns - 1):
        more = brought_up(edges.where("kind is null"), good_contexts(edges)).groupBy("word").agg(
            best.alias("more"))
        edges = saved(edges.join(more, "word", "left").select(
            "context", "word", F.coalesce("kind", "more").alias("kind")), "context_graph")
    return brought_up(placed.where("seed is null"), good_contexts(edges)).groupBy(
        "doc_id", "start", "end").agg(best.alias("kind")).select("doc_id", "kind", "start", "end")


def _joined(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", names[s["kind"]], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every document.

    Returns ``doc_id``, the numbers of base matches ``n_email``, ``n_ip``, ``n_card`` and
    ``n_phone``, and two lists of ``kind:start:end`` (code points, end exclusive), ordered
    by kind and start and joined by commas: ``base_spans`` and ``spans``, which adds what
    was found from contexts. Null and empty texts have none. Other columns are ignored.
    """
    own = docs.select(F.col(id_col).cast("bigint").alias("doc_id"),
                      F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = saved(all_matches(own), "pattern_matches")
    right = F.lit(False)
    for number, kind in enumerate(KINDS):
        right = right | ((F.col("kind") == number) & valid(kind, F.col("match")))
    base = rows.where(F.col("kind") < len(KINDS)).where(right).select("doc_id", "kind", "start", "end")
    word = F.regexp_replace("match", "[._%+-]+$", "")
    possible = F.col("word").rlike(f"^{_DOTTED}$")
    for number in range(len(KINDS)):
        possible = possible | can_be(F.col("word"), F.lit(number))
    candidates = rows.where(F.col("kind") == len(KINDS)).select(
        "doc_id", "start", (F.col("start") + F.length(word)).alias("end"), word.alias("word"),
        contexts(F.col("before"), F.col("after")).alias("contexts")).where(possible)
    more = discover(candidates, base)
    spans = (base.withColumn("base", F.lit(True)).union(more.withColumn("base", F.lit(False)))
             .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct(
                 "kind", "start", "end", "base"))).alias("all")))
    every = F.coalesce("all", F.array().cast(
        "array<struct<kind:int,start:int,end:int,base:boolean>>"))
    listed = own.select("doc_id").join(spans, "doc_id", "left").select(
        "doc_id", every.alias("all"), F.filter(every, lambda s: s["base"]).alias("first"))
    counts = [F.size(F.array_remove(F.transform("first", lambda s: s["kind"] == n), False))
              .cast("bigint").alias(f"n_{kind}") for n, kind in enumerate(KINDS)]
    return listed.select("doc_id", *counts, _joined(F.col("first")).alias("base_spans"),
                         _joined(F.col("all")).alias("spans"))

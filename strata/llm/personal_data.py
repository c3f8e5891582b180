"""Finds personal data in texts: mail addresses, IP addresses, card and phone numbers, and names.

Patterns find candidates. Those that meet the strict rule of their kind count at once; the others
(an address written as "name (at) host", a phone number without country code, a card number that
isn't quite right, a title before a name) are doubtful. Labelers vote on every candidate: its form, a
gazetteer of known beginnings and endings, the words before it, and what it touches. Nobody knows
which votes are right, so expectation-maximisation estimates how reliable each labeler is, from how
the votes agree with each other and with the strict rules. The probabilities it gives train a naive
Bayes classifier that also reads the neighbouring words and the shape of a candidate, and the
classifier decides on the doubtful ones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import cut

KINDS = ["email", "ip", "card", "phone", "name"]

#: Texts without a match of these aren't searched for the pattern.
NEEDED = {"email": "@", "phone": r"\+", "email in words": r"[\[(]at[\])]"}

#: Common given names that are hardly ever other words.
GIVEN_NAMES = """Alexander Andrea Andreas Anthony Barbara Beatriz Benjamin Carlos Caroline Catherine
Charlotte Christine Christopher Claudia Daniela David Elizabeth Emmanuel Federico Fernando Francisco
Gabriel Giovanni Guillaume Hannah Heinrich Isabelle Jacques Jennifer Jessica Johannes Jonathan Joseph
Katharina Laura Leonardo Lorenzo Margaret Michael Nicolas Olivia Patricia Philippe Rebecca Richard
Robert Roberto Sebastian Sophie Stephanie Susanne Thomas Valentina Veronica William Wolfgang""".split()
#: Top-level domains that most mail addresses end in.
DOMAINS = "com org net edu gov info io co uk de fr es it nl eu ca au ch at be se pl br mx jp in".split()

# Quantifiers are possessive and runs are entered at their start only, so that no text, however
# long, is scanned twice or exhausts the stack; what they match is the same. \G also lets a match
# start right after the last one.
LOCAL = r"A-Za-z0-9._%+-"
# Patterns that begin with a class look for it before they look back, which is quicker.
#: Name of a pattern, its kind and the pattern. The first of each kind has a strict rule, see below.
PATTERNS = [
    ("email", "email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    ("ip", "ip", r"(?=[0-9])(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    ("card", "card", r"(?=[0-9])(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){11,18}+"
                     r"(?![\x20-]?[0-9])"),
    ("phone", "phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ("email in words", "email", rf"(?<![{LOCAL}])[{LOCAL}]++\x20?[\[(]at[\])]\x20?"
                                r"[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++"),
    ("local phone", "phone", r"(?=[(0-9])(?<![0-9+().-])(?<![0-9]\x20)\(?0?[0-9]{2,4}\)?"
                             r"(?:[\x20/-][0-9]{3,5}){2}(?![\x20./-]?[0-9])"),
    ("name", "name", r"(?=[A-Z])(?<!\p{L})(?:(?:Mr|Mrs|Ms|Dr|Prof)\b\.?|" + "|".join(GIVEN_NAMES)
                     + r")\x20\p{Lu}\p{Ll}+(?:\x20\p{Lu}\p{Ll}+)?(?!\p{L})"),
]

#: Words that announce a kind, and words that announce some other number or name.
CUES = {"email": "mail|contact|write to|reach", "ip": r"\bip\b|address|host|server|login",
        "card": "card|visa|master|credit|debit|payment|charge", "name": "name|dear|signed|author|by",
        "phone": r"phone|\btel\b|call|mobile|cell|fax|contact|reach|whatsapp"}
OTHER_CUES = r"version|release|isbn|issn|order|invoice|serial|part|page|section|chapter|model|date"
LABELERS = ["form", "known", "cue", "apart"]
CONTEXT = 30


def _spots(documents: DataFrame) -> DataFrame:
    """Every row of documents, numbered, with the matches of each pattern and the text between."""
    found = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    for i, (name, _, pattern) in enumerate(PATTERNS):
        searched = F.when(F.col("text").rlike(NEEDED.get(name, "")), F.col("text"))
        found = found.withColumn(f"_m{i}", F.regexp_extract_all(
            F.coalesce(searched, F.lit("")), F.lit(pattern), F.lit(0)))
    for i, (_, _, pattern) in enumerate(PATTERNS):
        found = found.withColumn(f"_g{i}", F.when(F.size(f"_m{i}") > 0,
                                                  F.split("text", pattern, -1)))

    def placed(i: int) -> Column:
        between = F.col(f"_g{i}")
        return F.transform(f"_m{i}", lambda x, nth: F.struct(
            F.lit(i).alias("pattern"), nth.alias("nth"), x.alias("found"),
            F.length(between[nth]).alias("gap"), F.right(between[nth], F.lit(CONTEXT)).alias("before"),
            F.left(between[nth + 1], F.lit(CONTEXT)).alias("after")))

    spots = F.concat(*map(placed, range(len(PATTERNS))))
    return cut(found.select("doc_id", spots.alias("spots"))
               .withColumn("row", F.monotonically_increasing_id()))


def _luhn(digits: Column) -> Column:
    """Whether a digit string has a right check digit: every second digit from the right counts
    twice, less 9 if that has two digits, and all add up to a multiple of ten."""
    def value(i: Column) -> Column:
        d = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0),
                       lambda total, i: total + value(i)) % 10 == 0


def _strict() -> Column:
    """Whether a match of a kind's first pattern meets its rule."""
    pattern, found, n = F.col("pattern"), F.col("found"), F.length("digits")
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
    return (F.when(pattern == 0, True).when(pattern == 1, found.rlike(rf"^{part}(\.{part}){{3}}$"))
            .when(pattern == 2, F.when(n >= 16, _luhn(F.col("digits"))).otherwise(False))
            .when(pattern == 3, n.between(8, 15)).otherwise(False))


def _votes() -> dict[str, Column]:
    """Each labeler's vote on a candidate: 1 for personal data, -1 against, 0 for no opinion."""
    kind, found, digits = F.col("kind"), F.col("found"), F.col("digits")
    never = F.lit(False)
    vote = lambda yes, no=never: F.when(yes, 1).when(no, -1).otherwise(0)
    cue = F.lit(False)
    for name, words in CUES.items():
        cue = cue | (kind == name) & F.lower("before").rlike(words)
    tidy = ((F.col("pattern") == 4) | (F.col("pattern") == 5) & found.rlike(r"^\(?0")
            | found.rlike("^(Mr|Mrs|Ms|Dr|Prof)"))
    known = (F.when(kind == "email", vote(found.rlike(rf"(?i)[.\])] ?({'|'.join(DOMAINS)})$")))
             .when(kind == "card", vote(digits.rlike("^(4|5[1-5]|2[2-7]|3[47]|6)"), ~never))
             .when(kind == "name", vote(found.rlike(rf"\b({'|'.join(GIVEN_NAMES)})\b")))
             .otherwise(0))
    return {"form": vote(F.col("strict") | tidy, F.col("pattern") < 4),
            "known": known, "cue": vote(cue, F.lower("before").rlike(OTHER_CUES)),
            "apart": vote(never, F.col("before").rlike(r"[\p{L}\d_=/#\"]$")
                          | F.col("after").rlike(r"^[\p{L}\d_/\"]"))}


def candidates(spots: DataFrame) -> DataFrame:
    """One row for each candidate: row, kind, start, end, strict, its votes and what stands by it."""
    each = Window.partitionBy("row", "pattern").orderBy("nth")
    kinds = F.array(*[F.lit(kind) for _, kind, _ in PATTERNS])
    out = (spots.select("row", F.inline("spots"))
           .withColumn("end", F.sum(F.col("gap") + F.length("found")).over(each))
           .withColumn("start", F.col("end") - F.length("found"))
           .withColumn("kind", kinds[F.col("pattern")])
           .withColumn("digits", F.regexp_replace("found", "[^0-9]", ""))
           .withColumn("strict", _strict()))
    shape = F.regexp_replace(F.regexp_replace("found", r"\p{L}+", "a"), "[0-9]", "9")
    word = lambda c, at: F.lower(F.regexp_extract(c, at, 0))
    return out.select("row", "kind", "pattern", "start", "end", "strict",
                      *[v.alias(k) for k, v in _votes().items()],
                      word("before", r"\p{L}+(?=\P{L}*$)").alias("word_before"),
                      word("after", r"\p{L}+").alias("word_after"), shape.alias("shape"))


def estimate_reliability(patterns: list[dict], rounds: int = 30) -> list[float]:
    """The probability of personal data for each pattern of votes of one kind.

    Each pattern has its votes, n candidates, and `strict` if they are known to be personal data.
    Every labeler starts as somewhat better than chance, as strong as `weight` candidates.
    """
    weight, start = 10.0, {True: {1: 0.6, 0: 0.3, -1: 0.1}, False: {1: 0.1, 0: 0.3, -1: 0.6}}
    right = {(j, z): dict(start[z]) for j in LABELERS for z in (True, False)}
    share, likely = 0.3, []
    for _ in range(rounds):
        likely = []
        for p in patterns:
            yes, no = (math.log(s) + sum(math.log(right[j, z][p[j]]) for j in LABELERS)
                       for z, s in ((True, share), (False, 1 - share)))
            likely.append(1.0 if p["strict"] else 1 / (1 + math.exp(min(700, no - yes))))
        for j in LABELERS:
            for z in (True, False):
                n = {v: weight * start[z][v] for v in (1, 0, -1)}
                for p, q in zip(patterns, likely):
                    n[p[j]] += p["n"] * (q if z else 1 - q)
                right[j, z] = {v: n[v] / sum(n.values()) for v in n}
        open_ = [(p["n"], q) for p, q in zip(patterns, likely) if not p["strict"]]
        share = (0.3 * weight + sum(n * q for n, q in open_)) / (weight + sum(n for n, _ in open_))
    return likely


def _classified(found: DataFrame, bins: int) -> DataFrame:
    """The doubtful candidates with `likely`, the classifier's probability.

    Its weight for the votes is what reliability makes of them; weights for neighbouring words and
    shapes are learned, at most `bins` for each kind. Votes are counted by pattern, of which there
    are at most 2 * 3**4 for each kind.
    """
    spark = found.sparkSession
    counted = [r.asDict() for r in found.groupBy("kind", "strict", *LABELERS).agg(
        F.count(F.lit(1)).alias("n")).collect()]
    taught = []
    for kind in KINDS:
        patterns = [p for p in counted if p["kind"] == kind]
        taught += [(kind, p["strict"], *[p[j] for j in LABELERS], q)
                   for p, q in zip(patterns, estimate_reliability(patterns))]
    votes = ", ".join(f"{j} int" for j in LABELERS)
    labels = spark.createDataFrame(taught, f"kind string, strict boolean, {votes}, q double")
    traits = F.explode(F.array(*[F.pmod(F.xxhash64(F.lit(t), F.col(t)), F.lit(bins))
                                 for t in ("word_before", "word_after", "shape")])).alias("trait")
    rows = found.join(F.broadcast(labels), ["kind", "strict", *LABELERS])
    yes, n = F.sum("q").alias("yes"), F.count("q").alias("n")
    shares = rows.groupBy("kind").agg(yes, n).select(
        "kind", ((F.col("yes") + 1) / (F.col("n") + 2)).alias("share"))
    # A trait counts by how its share differs from that of all, as if seen five times more there.
    own = (F.col("yes") + 5 * F.col("share")) / (F.col("n") + 5)
    odds = lambda p: F.log(p / (1 - p))
    weights = (rows.select("kind", "q", traits).groupBy("kind", "trait").agg(yes, n)
               .join(F.broadcast(shares), "kind")
               .select("kind", "trait", (odds(own) - odds(F.col("share"))).alias("weight")))
    place = ["row", "kind", "pattern", "start", "end", "q"]
    score = F.log(F.col("q") / (1 - F.col("q") + 1e-12) + 1e-12) + F.sum("weight")
    return (rows.where("not strict").select(*place, traits)
            .join(F.broadcast(weights), ["kind", "trait"]).groupBy(*place)
            .agg(score.alias("score")).withColumn("likely", 1 / (1 + F.exp(-F.col("score")))))


def find_personal_data(documents: DataFrame, min_likely: float = 0.9, bins: int = 4096) -> DataFrame:
    """Per document (doc_id, text): `spans`, an array of (kind_no, start, end, kind, strict).

    Positions are in code points, the end exclusive; spans are in order of kind and start. Strict
    spans meet the rule of their kind: any mail address; an IP address with parts up to 255; a
    card number of 16 to 19 digits with a right check digit; a phone number with + and 8 to 15
    digits. Others are those that the classifier finds at least min_likely, and that overlap no
    strict span. Null and empty texts have none. Rows that repeat a doc_id, or have none, are
    searched each for itself. Other columns are not read.
    """
    spots = _spots(documents)
    found = cut(candidates(spots.where(F.size("spots") > 0)))
    sure = found.where("strict").select("row", "kind", "start", "end", "strict")
    more = _classified(found, bins).where(F.col("likely") >= min_likely).select(
        "row", "kind", "start", "end", F.lit(False).alias("strict"))
    by_place = Window.partitionBy("row").orderBy("start", F.desc("strict"), "end", "kind")
    ends = F.max(F.when(F.col("strict"), F.col("end"))).over(
        by_place.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.min(F.when(F.col("strict"), F.col("start"))).over(
        by_place.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(ends, F.lit(0)) <= F.col("start")) & (
        F.coalesce(starts, F.col("end")) >= F.col("end"))
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).alias("kind_no")
    spans = (sure.unionByName(more).withColumn("_free", free).where("strict or _free")
             .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                 number, "start", "end", "kind", "strict"))).alias("spans")))
    return spots.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array().cast(spans.schema["spans"].dataType)).alias("spans"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: strict spans counted by kind and digested, and all spans."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    strict = F.filter("spans", lambda s: s["strict"])
    count = lambda kind: F.size(F.filter(strict, lambda s: s["kind"] == kind)).cast("bigint")
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")
    return find_personal_data(documents).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
        F.sha2(named(strict).cast("binary"), 256).alias("base_sha256"),
        named(F.col("spans")).alias("spans"))

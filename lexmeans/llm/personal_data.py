"""Personal data in texts: e-mail addresses, IP addresses, card numbers and phone numbers.

Fixed patterns with checks find the plain forms; these always count.  Wider patterns propose
further spans, such as ``name (at) example (dot) org`` or a card number glued to another number.
Six labelers vote on every span: its layout, lists of known endings and prefixes, the words before
it, and so on.  How reliable each labeler is follows from how they agree (expectation
maximisation over the counts of vote patterns).  The resulting probabilities train a naive Bayes
classifier on features of the span and its surroundings, which decides on the proposed spans.

Everything runs as column expressions: a text is cut at its matches, and the lengths of the pieces
give the positions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lexmeans.session import stored

KINDS = ["email", "ip", "card", "phone"]

# Each pattern finds the same matches as the plain form in the comment, in time linear in the text.
_PLAIN = {
    # [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    # [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # [0-9]([\x20-]?[0-9])+
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_WIDE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+ ?[(\[{](?:at|@)[)\]}] ?[a-z0-9-]{1,63}+(?: ?(?:\.|[(\[{](?:dot|\.)[)\]}]) ?[a-z0-9-]{1,63}+){1,8}+",
    "ip": r"(?<![0-9A-Za-z:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Za-z:])",
    "card": r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}|3[0-9]{3}([ -])[0-9]{6}\2[0-9]{5})(?![0-9])",
    "phone": r"(?<![0-9+(.-])(?:00[1-9][0-9]{0,2}[ -]?)?\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
}
_BYTE = r"^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])\z"

# What a whole span looks like when it is written with care.
_LAYOUT = {
    "email": r"(?i)^[a-z0-9](?:[a-z0-9._%+-]{0,62}[a-z0-9])?@(?:[a-z0-9-]++\.)++[a-z]{2,}\z",
    "ip": r"^(?:(?:0|[1-9][0-9]{0,2})(?:\.(?:0|[1-9][0-9]{0,2})){3}|[0-9a-fA-F:]+)\z",
    "card": r"^(?:[0-9]{14,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\z",
    "phone": r"^(?:\+[0-9]{1,3}[ .-]?)?\(?[0-9]{1,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}\z",
}
# Common endings of addresses, first numbers of IP addresses in use, prefixes of card issuers, country codes.
_KNOWN = {
    "email": r"(?i)[.)\]} ](?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es|it|nl|ch|at|be|pl|se|us|ca|au|in|jp|br|mx)\z",
    "ip": r"^(?:[1-9]|[1-9][0-9]|1[0-9][0-9]|2[01][0-9]|22[0-3])\.|^[23][0-9a-f]{3}:",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[0478]|6011|65|62|35)",
    "phone": r"^(?:\+|00)(?:1|7|20|27|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|^\(?[2-9][0-9]{2}\)?[ .-]",
}
_BEFORE = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|reach|address|from|to)\b\W*\z",
    "ip": r"(?i)\b(?:ip|ipv[46]|address|host|server|client|from|login)\b\W*\z",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|debit|payment|account)\b\W*(?:number|no|nr)?\W*\z",
    "phone": r"(?i)\b(?:phone|tel|telephone|call|mobile|cell|fax|whatsapp|contact|dial)\b\W*(?:number|no|nr)?\W*\z",
}
_OTHER_NUMBER = r"(?i)(?:\b(?:version|build|release|isbn|issn|order|invoice|serial|id|ref|item|page|chapter|section)\b\W*|\bv|[#=/])\z"
_VOTERS = 6
# Places for the classifier's features.
_SLOTS = 1024


def _by_kind(kind: Column, make) -> Column:
    return F.coalesce(*(F.when(kind == k, make(k)) for k in KINDS))


def _spans(texts: DataFrame) -> DataFrame:
    """Every match of every pattern with its place, and one row without a kind for each text."""
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(plain).alias("plain"),
            F.split(text, pattern, -1).alias("pieces"),
            F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found"),
        )
        for plain, patterns in ((True, _PLAIN), (False, _WIDE))
        for kind, pattern in patterns.items()
    ]
    none = F.struct(*(F.lit(None).cast(t).alias(c) for c, t in (("kind", "string"), ("plain", "boolean"), ("pieces", "array<string>"), ("found", "array<string>"))))
    # Numbered before the rows multiply; the result is stored, so the numbers stay.
    numbered = texts.withColumn("doc", F.monotonically_increasing_id())
    pieces = numbered.select("doc_id", "doc", F.inline(F.array(none, *cut)))
    pieces = pieces.where(F.col("kind").isNull() | (F.size("found") > 0))
    match = F.transform(
        "found",
        lambda m, i: F.struct(
            i.alias("turn"),
            m.alias("span"),
            F.char_length(m).alias("length"),
            F.char_length(F.get("pieces", i)).alias("gap"),
            F.right(F.get("pieces", i), F.lit(40)).alias("before"),
            F.left(F.get("pieces", i + 1), F.lit(1)).alias("after"),
        ),
    )
    rows = pieces.select("doc_id", "doc", "kind", "plain", F.inline_outer(match)).repartition("doc")
    end = F.sum(F.col("gap") + F.col("length")).over(Window.partitionBy("doc", "kind", "plain").orderBy("turn"))
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.col("length"))


def _luhn(digits: Column) -> Column:
    """Whether the last digit fits the others, for strings of digits."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d, i: d.cast("int") * (1 + i % 2))
    return F.aggregate(values, F.lit(0), lambda total, v: total + v - F.when(v > 9, 9).otherwise(0)) % 10 == 0


def _valid(kind: Column, plain: Column, span: Column, digits: Column) -> Column:
    size = F.char_length(digits)
    return (
        F.when(kind == "ip", ~plain | F.forall(F.split(span, r"\."), lambda part: part.rlike(_BYTE)))
        .when(kind == "card", F.when(size.between(14, 19), _luhn(digits)).otherwise(False))
        .when(kind == "phone", size.between(10, 15))
        .otherwise(True)
    )


def _judged(spans: DataFrame) -> DataFrame:
    """The candidates: spans with votes and features; proposed ones only where no plain one lies."""
    kind, span = F.col("kind"), F.col("span")
    digits = F.regexp_replace(span, "[^0-9]", "")
    checked = spans.withColumn("digits", digits).withColumn("valid", _valid(kind, F.col("plain"), span, F.col("digits")))
    # Short runs of digits are ordinary numbers.
    checked = checked.where("kind is null or kind in ('email', 'ip') or length(digits) >= if(kind = 'card', 12, 7)")
    sure = F.col("plain") & F.col("valid")
    place = Window.partitionBy("doc").orderBy("start", F.desc(sure), "kind", "plain")
    earlier = F.max(F.when(sure, F.col("end"))).over(place.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(sure, F.col("start"))).over(place.rowsBetween(1, Window.unboundedFollowing))
    free = (F.coalesce(earlier, F.lit(0)) <= F.col("start")) & (F.coalesce(later, F.col("end")) >= F.col("end"))
    rows = checked.withColumn("free", free).where(F.col("kind").isNull() | sure | F.col("free"))

    before, after = F.col("before"), F.col("after")

    def vote(yes: Column, no: Column) -> Column:
        return F.when(yes, 1).when(no, -1).otherwise(0)

    layout = _by_kind(kind, lambda k: span.rlike(_LAYOUT[k]))
    known = _by_kind(kind, lambda k: span.rlike(_KNOWN[k]))
    told = _by_kind(kind, lambda k: before.rlike(_BEFORE[k]))
    glued = before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(r"^[\p{L}\p{N}]")
    votes = [
        vote(layout, F.lit(False)),
        vote(known, ~known),
        vote(told, F.lit(False)),
        vote(F.lit(False), before.rlike(_OTHER_NUMBER)),
        vote(F.lit(False), glued),
        vote(F.col("valid"), ~F.col("valid")),
    ]
    shape = F.regexp_replace(F.regexp_replace(span, r"\p{L}+", "a"), "[0-9]+", "9")
    signs = [
        F.lit(""),
        F.left(shape, F.lit(40)),
        F.char_length("digits").cast("string"),
        F.lower(F.regexp_extract(before, r"(\p{L}+)\P{L}*\z", 1)),
        F.concat(F.col("valid").cast("string"), glued.cast("string"), known.cast("string")),
    ]
    slots = [F.pmod(F.xxhash64(kind, F.lit(i), sign), F.lit(_SLOTS)).cast("int") for i, sign in enumerate(signs)]
    return rows.select(
        "doc_id", "doc", "kind", "start", "end", "valid", sure.alias("sure"),
        F.when(kind.isNotNull(), F.array(*votes)).alias("votes"),
        F.when(kind.isNotNull(), F.array(*slots)).alias("slots"),
    )


def label_weights(patterns: Sequence[Row], rounds: int = 30) -> tuple[float, list[list[float]]]:
    """Log odds before any vote, and for each labeler those of the votes -1, 0 and 1.

    ``patterns`` has ``votes`` and ``count`` for every combination of votes that occurs, at most
    three to the power of the labelers.  Labelers start out as right more often than wrong.
    """
    odds, weights = 0.0, [[-1.5, 0.0, 1.5] for _ in range(_VOTERS)]
    for _ in range(rounds):
        real, other = ([[1.0] * 3 for _ in range(_VOTERS)] for _ in range(2))
        total = [1.0, 1.0]
        for votes, count in patterns:
            score = odds + sum(w[v + 1] for w, v in zip(weights, votes))
            share = 1 / (1 + math.exp(-max(-500.0, min(500.0, score))))
            total[0] += count * share
            total[1] += count * (1 - share)
            for place, v in enumerate(votes):
                real[place][v + 1] += count * share
                other[place][v + 1] += count * (1 - share)
        odds = math.log(total[0] / total[1])
        weights = [[math.log(r / (total[0] + 2) / (o / (total[1] + 2))) for r, o in zip(*both)] for both in zip(real, other)]
    return odds, weights


def _probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All spans of personal data in each text: ``doc_id, spans``, one row per row of ``docs``.

    Reads ``doc_id`` (any values, null and repeated ones too) and the whole ``text``; null is
    empty.  ``spans`` is an array of ``start, kind, end, plain, score``, ordered by start, then by
    kind as in ``KINDS``.  Positions count code points, ``end`` is exclusive.  Plain spans match a
    fixed pattern and its check; the others were proposed by a wider one and accepted by the
    classifier with a ``score`` of 0.5 or more.  They pass the same checks and overlap no plain
    span.  Texts without personal data have an empty array.  An empty table gives no rows.
    """
    spans = stored(_judged(_spans(docs.select("doc_id", "text"))), "spans")
    candidates = spans.where("kind is not null")
    # One row for each combination of votes, so this stays small whatever the corpus.
    odds, weights = label_weights(candidates.groupBy("votes").count().collect())
    voted = [F.get(F.array(*map(F.lit, w)), F.get("votes", F.lit(i)) + 1) for i, w in enumerate(weights)]
    labelled = candidates.select("slots", _probability(sum(voted, F.lit(odds))).alias("real"))
    sums = labelled.select(F.explode("slots").alias("slot"), "real").groupBy("slot").agg(F.sum("real"), F.sum(1 - F.col("real")))
    found = {slot: (real, other) for slot, real, other in sums.collect()}
    real, other = (1 + sum(both[i] for both in found.values()) / 5 for i in (0, 1))
    # A feature's log odds beyond those of all spans; half a span of each label is added.
    beyond = [math.log((a + 0.5) / (b + 0.5) * other / real) if found else 0.0 for a, b in (found.get(s, (0, 0)) for s in range(_SLOTS))]
    table = F.array(*map(F.lit, beyond))
    score = _probability(F.aggregate("slots", F.lit(math.log(real / other)), lambda total, slot: total + F.get(table, slot)))

    scored = spans.withColumn("score", score)
    kept = F.col("sure") | (F.col("valid") & (F.col("score") >= 0.5))
    span = F.struct("start", F.array_position(F.lit(KINDS), F.col("kind")).alias("place"), "kind", "end", F.col("sure").alias("plain"), "score")
    listed = scored.groupBy("doc").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(F.when(kept, span))).alias("spans"))
    return listed.select("doc_id", F.transform("spans", lambda s: s.dropFields("place")).alias("spans"))

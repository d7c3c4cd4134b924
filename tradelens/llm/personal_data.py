"""Personal data in texts: by form, and by the company it keeps.

E-mail addresses, IP addresses, card and phone numbers have forms that patterns
can check. The ones found serve as seeds: the one or two words before a value are
lexical patterns, and a pattern is as good as the share of personal data among all
values that follow it. Other values after good patterns gain belief, which in turn
supports more patterns. Once this graph of patterns and values has settled, the
values with high belief are personal data too, though their form is irregular.
Everything runs on DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import release, stored

KINDS = ("email", "ip", "card", "phone")

# Possessive repetition and the look-behinds keep the patterns linear on long
# runs of letters or digits; they match what the plain forms would.
_MAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_ADDRESS = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[ -]?+[0-9]){13,}+"
_PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# Values of irregular form: something at something, or a group of numbers.
_LOOSE = (
    r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++(?:@|\(at\)|\[at\])[A-Za-z0-9.-]++"
    r"|(?<![0-9])[0-9]++(?:[ ().-]{1,2}+[0-9]++)*+"
)
# Matches placed in one go. Each step over them copies those before it.
_PLACED_AT_ONCE = 128
# A pattern counts once the beliefs in the values after it add up to this, and a
# value is accepted from this belief on.
MIN_KNOWN = 5
MIN_BELIEF = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    reverse = F.reverse(_digits(value))

    def add(total: Column, place: Column) -> Column:
        digit = reverse.substr(place, F.lit(1)).cast("int")
        doubled = digit * 2
        return total + F.when(place % 2 == 1, digit).when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(1), F.length(reverse)), F.lit(0), add) % 10 == 0


_CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": lambda value: value.rlike(rf"^{_BYTE}\.{_BYTE}\.{_BYTE}\.{_BYTE}$"),
    "card": lambda value: F.when(F.length(_digits(value)) <= 19, _passes_luhn(value)).otherwise(False),
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
}


def _last_words(text: Column, count: int) -> Column:
    """The last words of a text, as a hash; null without any."""
    for space in ("", "\t\n\r"):
        text = F.substring_index(F.rtrim(F.translate(text, space, " " * len(space)) if space else text), " ", -count)
    return F.when(text != "", F.xxhash64(F.lower(text)))


def _matches(text: Column, pattern: str, kind: Column | None = None) -> Column:
    """Structs (start, kind, end, value, before) of a pattern's matches, in code
    points; `before` has the patterns of one and of two words before the match. The
    text between matches gives their places."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.slice(F.split(text, pattern), 1, F.greatest(F.size(values), F.lit(0)))
    pairs = F.zip_with(
        gaps,
        values,
        lambda gap, value: F.struct(
            F.length(gap).alias("gap"), value.alias("value"), F.array(_last_words(gap, 1), _last_words(gap, 2)).alias("before")
        ),
    )
    kind = (F.lit(None) if kind is None else kind).cast("int")
    match_type = "struct<start:int,kind:int,end:int,value:string,before:array<bigint>>"

    def place(seen: Column, pair: Column) -> Column:
        start = seen["end"] + pair["gap"]
        end = start + F.length(pair["value"])
        match = F.struct(
            start.alias("start"), kind.alias("kind"), end.alias("end"), pair["value"].alias("value"), pair["before"].alias("before")
        )
        return F.struct(end.alias("end"), F.concat(seen["found"], F.array(match)).alias("found"))

    def place_block(seen: Column, block: Column) -> Column:
        start = F.struct(seen["end"].alias("end"), F.array().cast(f"array<{match_type}>").alias("found"))
        placed = F.aggregate(block, start, place)
        return F.struct(placed["end"].alias("end"), F.concat(seen["found"], F.array(placed["found"])).alias("found"))

    def in_blocks(pairs: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.size(pairs) / _PLACED_AT_ONCE).cast("int"))
        return F.transform(numbers, lambda block: F.slice(pairs, block * _PLACED_AT_ONCE + 1, _PLACED_AT_ONCE))

    # As an element of an array, the pairs are found once and not for each block.
    blocks = F.element_at(F.transform(F.array(pairs), in_blocks), 1)
    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<array<{match_type}>>").alias("found"))
    return F.aggregate(blocks, start, place_block, lambda seen: F.flatten(seen["found"]))


def _regular(text: Column) -> Column:
    patterns = dict(zip(KINDS, (_MAIL, _ADDRESS, _CARD, _PHONE)))

    def found(kind: str) -> Column:
        matches = _matches(text, patterns[kind], F.lit(KINDS.index(kind)))
        return F.filter(matches, lambda match: _CHECKS[kind](match["value"]))

    return F.array_sort(F.concat(*map(found, KINDS)))


def _possible_kind(value: Column) -> Column:
    """What an irregular value could be, by its signs and number of digits. Card
    numbers have a check digit in any form."""
    digits = F.length(_digits(value))
    return (
        F.when(value.rlike("@|at"), KINDS.index("email"))
        .when(value.rlike(r"^[0-9]+([.-][0-9]+){3}$") & (digits <= 12), KINDS.index("ip"))
        .when(digits.between(14, 19), F.when(_passes_luhn(value), KINDS.index("card")))
        .when(digits.between(7, 13), KINDS.index("phone"))
    )


def _believed(values: DataFrame) -> DataFrame:
    """(kind, value) of the irregular values that their contexts give away.

    `values` has (kind, value, pattern, known) for each occurrence and pattern;
    `kind` is null for values that can't be personal data. Each pair of a pattern
    and a value counts once, however often it occurs.
    """
    pairs = stored(
        values.filter("pattern is not null").groupBy("kind", "pattern", "value").agg(F.max("known").alias("known")),
        "pattern-values",
    )
    followers = pairs.groupBy("pattern").agg(F.count("*").alias("followers"))
    pairs = pairs.filter("kind is not null")
    beliefs, before = pairs.select("kind", "value", F.col("known").cast("double").alias("belief")).distinct(), None
    while True:
        believed = F.sum("belief")
        score = F.when(believed >= MIN_KNOWN, believed / F.first("followers")).otherwise(0.0)
        supported = pairs.join(beliefs, ["kind", "value"]).join(followers, "pattern")
        patterns = supported.groupBy("kind", "pattern").agg(score.alias("score")).filter("score > 0")
        scored = pairs.join(patterns, ["kind", "pattern"], "left").groupBy("kind", "value")
        belief = F.greatest(F.max("known").cast("double"), F.coalesce(F.max("score"), F.lit(0.0)))
        earlier, beliefs = beliefs, stored(scored.agg(F.max("known").alias("known"), belief.alias("belief")), "beliefs")
        if before is not None:
            release(earlier)
        # Beliefs only grow, and never beyond 1.
        state = beliefs.agg(F.count("*"), F.sum(F.round("belief", 2).cast("decimal(20,2)"))).first()
        if state == before:
            return beliefs.filter((F.col("known") == 0) & (F.col("belief") >= MIN_BELIEF)).select("kind", "value")
        before = state


def find_personal_data(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """(record, regular, spans) for each row of `docs`.

    `record` is a struct of the row's own columns, so none can clash: all of them, or
    those in `keep`. They are shuffled, so texts are best left out where the result
    needs none. `regular` lists what the patterns found and `spans` adds what contexts
    gave away: as structs (start, kind, end), in code points with the end exclusive,
    `kind` a place in KINDS, sorted. Null and empty texts have none. Repeated rows are
    searched one by one.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    kept = docs.columns if keep is None else keep
    scanned = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            F.struct(*[docs[name] for name in kept]).alias("record"),
            _regular(content).alias("regular"),
            _matches(content, _LOOSE).alias("loose"),
        ),
        "personal-data",
    )

    # Values that overlap a regular one are no finds of their own. What ends last
    # before a value and what starts first after it tell, in two runs over a text's
    # matches in order.
    matches = scanned.select("row", F.inline(F.concat("regular", "loose"))).withColumn("known", F.col("kind").isNotNull())
    forth = Window.partitionBy("row").orderBy("start", F.desc("known"))
    back = Window.partitionBy("row").orderBy(F.desc("start"), F.desc("known"))
    last_end = F.max(F.when(F.col("known"), F.col("end"))).over(forth.rowsBetween(Window.unboundedPreceding, -1))
    next_start = F.min(F.when(F.col("known"), F.col("start"))).over(back.rowsBetween(Window.unboundedPreceding, -1))
    apart = matches.withColumns({"last_end": last_end, "next_start": next_start}).filter(
        "known or coalesce(last_end <= start, true) and coalesce(next_start >= end, true)"
    )
    occurrences = stored(
        apart.select(
            "row",
            "start",
            F.coalesce("kind", _possible_kind(F.col("value"))).alias("kind"),
            "end",
            F.lower("value").alias("value"),
            "before",
            F.col("known").cast("int").alias("known"),
        ),
        "personal-data-values",
    )
    added = (
        occurrences.filter("known = 0")
        .join(_believed(occurrences.withColumn("pattern", F.explode("before"))), ["kind", "value"])
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", "kind", "end")).alias("added"))
    )
    plain = F.transform("regular", lambda match: F.struct(match["start"], match["kind"], match["end"]))
    both = F.when(F.col("added").isNull(), plain).otherwise(F.array_sort(F.concat(plain, F.col("added"))))
    return scanned.join(added, "row", "left").select("record", plain.alias("regular"), both.alias("spans"))


def describe_spans(spans: Column) -> Column:
    """`kind:start:end` of each span, joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda span: F.concat_ws(":", F.get(names, span["kind"]), span["start"], span["end"])), ","
    )


def mask(text: Column, spans: Column) -> Column:
    """`text` with each span replaced by its kind, such as <email>. Of spans
    that overlap, the first gives the name."""
    names = F.array(*[F.lit(f"<{kind}>") for kind in KINDS])

    def copy(seen: Column, span: Column) -> Column:
        between = text.substr(seen["end"] + 1, span["start"] - seen["end"])
        longer = F.concat(seen["text"], between, F.get(names, span["kind"]))
        return F.struct(
            F.greatest(seen["end"], span["end"]).alias("end"),
            F.when(span["start"] >= seen["end"], longer).otherwise(seen["text"]).alias("text"),
        )

    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))
    rest = lambda seen: F.concat(seen["text"], text.substr(seen["end"] + 1, F.length(text)))
    return F.aggregate(spans, start, copy, rest)


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == KINDS.index(kind))).cast("long")

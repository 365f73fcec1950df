"""Personal data in texts: fixed patterns, and identifiers found by bootstrapped contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by pattern. They are
also seeds: the label in front of a seed, such as ``contact:``, or the two plain words there,
such as ``me at``, become a lexical pattern. Labels and the values behind them form a graph.
Scores travel over it for a few rounds: a label is as good as the values that it introduces, a
value as good as the labels that introduce it. Values of high-scoring labels that no pattern
knows are unseen identifiers. Long numbers are reported wherever they occur. A short or lettered
value may be any word elsewhere, so it is one only behind its label, and plain words introduce
long numbers only.

All of it is built-in column functions and joins.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.llm.arrow_rows import read_documents
from lotpulse.llm.staging import stage

KINDS = ("email", "ip", "card", "phone", "found")
ROUNDS = 3
MIN_VALUES = 5
MIN_SCORE = 0.9
LABEL_CHARS = 64

#: Possessive repeats and the look-behinds keep the search linear; they match the same text as
#: plain greedy ones. ``\G`` allows a match right after the one before.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: A word with a digit and the groups of digits after it, or any word behind a label. Words end
#: at quotes and label signs, and without punctuation.
CANDIDATE = (r"(?<![^ \t-\r:=#\"'])[^ \t-\r:=#\"'0-9]*+[0-9](?:[^ \t-\r:=#\"']*[\p{L}\p{N}])?"
             r"(?:(?:\) ?| )?[(.-]?[0-9]++(?![\p{L}]))*+"
             r"|(?<=[:=#][ \t-\r\"']{0,3})(?<![\p{L}\p{N}])[^ \t-\r:=#\"']*[\p{L}\p{N}]")
#: Numbers with this many digits mean the same in all places.
LONG_DIGITS = 7
#: One or two words in front that end like a label, or two plain words.
LABEL = (r"((?:[^ \t-\r]+ )?[^ \t-\r]*[\p{L}\p{N}_)\"'] ?[:=#](?=[ \t-\r\"']*$)"
         r"|(?<![^ \t-\r])[\p{L}']+ [\p{L}']+(?= $))")
#: Running sums are gathered in blocks of this size.
BLOCK = 256


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, also where ``use`` loops over an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` (a sum or maximum) of the whole numbers from 0 up to each of them.

    Adding to an array copies it, so blocks of BLOCK numbers are combined each, and then moved
    by what all blocks before them give.
    """
    def last(found: Column) -> Column:
        return F.coalesce(F.get(found, F.size(found) - 1), F.lit(0))

    def add(found: Column, number: Column) -> Column:
        return F.concat(found, F.array(combine(last(found), number)))

    def cut(all_numbers: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(all_numbers), F.lit(1)), F.lit(BLOCK))
        return F.transform(starts, lambda start: F.aggregate(
            F.slice(all_numbers, start, F.lit(BLOCK)), F.array().cast("array<int>"), add))

    def move(blocks: Column) -> Column:
        before = F.aggregate(blocks, F.array(F.lit(0)), lambda found, block: add(found, last(block)))
        return once(before, lambda sums: F.flatten(F.transform(
            blocks, lambda block, i: F.transform(block, lambda number: combine(F.get(sums, i), number)))))

    return once(once(numbers, cut), move)


def matches_with_labels(text: Column, pattern: str, possible: Column) -> Column:
    """(start, end, value, label) of all matches; positions count characters.

    The text between matches gives their positions. ``possible`` is a cheap test that holds
    for every text with a match. Labels are looked for in the LABEL_CHARS characters in front.
    """
    both = F.when(possible, F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"),
                                     F.split(text, pattern, -1).alias("gaps")))

    def with_ends(b: Column) -> Column:
        sizes = F.transform(b["values"], lambda value, i: F.length(F.get(b["gaps"], i)) + F.length(value))
        return F.struct(b["values"].alias("values"), b["gaps"].alias("gaps"),
                        running(sizes, lambda end, size: end + size).alias("ends"))

    def spans(b: Column) -> Column:
        def span(value: Column, i: Column) -> Column:
            end = F.get(b["ends"], i)
            before = F.when(i > 0, F.right(F.get(b["values"], i - 1), F.lit(LABEL_CHARS))).otherwise("")
            front = F.right(F.concat(before, F.get(b["gaps"], i)), F.lit(LABEL_CHARS))
            return F.struct((end - F.length(value)).alias("start"), end.alias("end"), value.alias("value"),
                            F.regexp_extract(front, LABEL, 1).alias("label"))

        return F.transform(b["values"], span)

    return F.coalesce(once(once(both, with_ends), spans),
                      F.array().cast("array<struct<start:int,end:int,value:string,label:string>>"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def is_card(value: Column) -> Column:
    """14 to 19 digits that pass the Luhn check."""
    digits = F.reverse(_digits(value))

    def weighted(digit: Column, i: Column) -> Column:
        number = F.coalesce(digit.try_cast("int"), F.lit(0))
        return F.when(i % 2 == 0, number).when(number > 4, 2 * number - 9).otherwise(2 * number)

    total = F.aggregate(F.transform(F.split(digits, ""), weighted), F.lit(0), lambda a, n: a + n)
    return F.length(digits).between(14, 19) & (total % 10 == 0)


def is_ip(value: Column) -> Column:
    """Four numbers of at most 255."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def is_phone(value: Column) -> Column:
    return F.length(_digits(value)).between(10, 15)


def is_long(value: Column) -> Column:
    return F.length(_digits(value)) >= LONG_DIGITS


def _kind(found: Column, number: int, valid=None) -> Column:
    if valid is not None:
        found = F.filter(found, lambda m: valid(m["value"]))
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(number).alias("kind"),
                                                 m["end"].alias("end"), F.lower(m["value"]).alias("value"),
                                                 F.lower(m["label"]).alias("label")))


def is_signed(label: Column) -> Column:
    """Whether the label ends in a sign and not in a plain word."""
    return F.right(label, F.lit(1)).isin(":", "=", "#")


def without_overlaps(base: Column, candidates: Column) -> Column:
    """The candidates that overlap no base match.

    In order of their starts, the base matches before a candidate must end before it. As
    candidates never overlap each other, only the very next match can begin inside one.
    """
    def free(b: Column) -> Column:
        return F.filter(b["all"], lambda m, i: (m["kind"] == 4) & (F.get(b["ends"], i) <= m["start"])
                        & (F.coalesce(F.get(b["all"], i + 1)["start"], m["end"]) >= m["end"]))

    def with_ends(every: Column) -> Column:
        ends = F.transform(every, lambda m: F.when(m["kind"] < 4, m["end"]).otherwise(0))
        return F.struct(every.alias("all"), running(ends, lambda last, end: F.greatest(last, end)).alias("ends"))

    return F.when((F.size(base) == 0) | (F.size(candidates) == 0), candidates).otherwise(
        once(once(F.array_sort(F.concat(base, candidates)), with_ends), free))


def scan(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns with ``base`` matches and ``candidates`` that overlap none of them."""
    t = F.col("_text")
    base = F.concat(
        _kind(matches_with_labels(t, EMAIL, F.contains(t, F.lit("@"))), 0),
        _kind(matches_with_labels(t, IP, t.rlike(IP)), 1, is_ip),
        _kind(matches_with_labels(t, CARD, t.rlike(r"[0-9](?:[ -]?[0-9]){13}")), 2, is_card),
        _kind(matches_with_labels(t, PHONE, F.contains(t, F.lit("+"))), 3, is_phone))
    wider = F.filter(_kind(matches_with_labels(t, CANDIDATE, t.rlike("[0-9]|[:=#]")), 4),
                     lambda c: is_signed(c["label"]) | is_long(c["value"]))
    return (docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))
            .select(*keep, F.array_sort(base).alias("base"), wider.alias("candidates"))
            .withColumn("candidates", without_overlaps(F.col("base"), F.col("candidates"))))


def last_word(label: str) -> Column:
    """The label without the word in front, which often is no part of it."""
    return F.regexp_extract(label, r"[^ ]+ ?[:=#]$", 0)


def score_values(links: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """(value, score) of values that are no seeds, from distinct (label, value, seed).

    Seeds score 1, other values 0 at first. In each round a label gets the mean score of its
    values, if at least MIN_VALUES of them are seeds, and a value the probability that one of
    its labels is right.
    """
    found = links.where("not seed").select("value", F.lit(0.0).alias("score")).distinct()
    for _ in range(rounds):
        score = F.when(F.col("seed"), F.lit(1.0)).otherwise(F.col("score"))
        labels = (links.join(found, "value", "left").groupBy("label")
                  .agg(F.avg(score).alias("mean"), F.count_if("seed").alias("seeds"))
                  .where(F.col("seeds") >= MIN_VALUES))
        wrong = F.greatest(1 - F.col("mean"), F.lit(1e-9))
        found = stage(links.where("not seed").join(labels, "label").groupBy("value")
                      .agg((1 - F.exp(F.sum(F.log(wrong)))).alias("score")), "identifier_scores")
    return found


def find_personal_data(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """One row per document: the ``keep`` columns and ``spans``, (start, kind, end) in order.

    ``kind`` counts KINDS from 0. Base matches always stay; identifiers with a score of
    MIN_SCORE or more are added. Null and empty texts have no spans; repeated rows get equal
    spans.
    """
    found = stage(scan(docs, text, keep).withColumn("_row", F.monotonically_increasing_id()), "personal_matches")
    seen = found.select("_row", F.explode(F.concat("base", "candidates")).alias("match")).select(
        "_row", "match.*", (F.col("match.kind") < 4).alias("seed"))
    bound = ~F.col("seed") & ~is_long(F.col("value"))
    seen = seen.withColumn("value", F.when(bound, F.concat_ws("\n", last_word("label"), "value")).otherwise(F.col("value")))
    labels = F.explode(F.array_distinct(F.array("label", last_word("label"))))
    links = stage(seen.where("label != ''").select(labels.alias("label"), "value", "seed").where("label != ''")
                  .groupBy("label", "value").agg(F.max("seed").alias("seed")), "label_values")
    trusted = score_values(links).where(F.col("score") >= MIN_SCORE).select("value")
    added = (seen.where("not seed").join(trusted, "value").groupBy(F.col("_row").alias("_added_row"))
             .agg(F.collect_list(F.struct("start", "kind", "end")).alias("_added")))
    plain = F.transform("base", lambda m: F.struct(*(m[c].alias(c) for c in ("start", "kind", "end"))))
    more = F.coalesce("_added", F.array().cast(added.schema["_added"].dataType))
    return (found.join(added, F.col("_row") == F.col("_added_row"), "left")
            .select(*keep, F.array_sort(F.concat(plain, more)).alias("spans")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts of each base kind, and all spans."""
    found = find_personal_data(read_documents(spark, data_dir))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.get(names, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    base = F.filter("spans", lambda s: s["kind"] < 4)
    return found.select("doc_id", *map(count, range(4)), F.sha2(listed(base), 256).alias("base_sha256"), listed("spans").alias("spans"))

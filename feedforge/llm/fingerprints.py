"""Document fingerprints that tell how much two versions have in common.

A text is a set of paragraph digests; paragraphs are lines, long ones cut at a
sentence end.  An invertible Bloom lookup table adds every digest to three of
its cells.  The difference of two texts' tables holds only the digests that
one of them lacks, and peeling recovers these: a cell with a single digest
gives it away, which frees its other cells.  Where peeling gets stuck, larger
tables are tried.  Long texts use several small tables, each for a share of
the digests, so the work grows with the length.

Everything is built from SQL functions and runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedforge.session import staged

PARAGRAPH = r"[^\n]{100}[^\n.!?]*[.!?]*|[^\n]+"
DIGESTS_A_TABLE = 10
TABLE_BITS = (3, 5, 7, 9, 11)  # two to this power are the cells of each hash function
SMALL = 200_000  # rows that may be broadcast


def paragraph_digests(text: str) -> Column:
    """The distinct paragraph digests of a string column, in order of first occurrence."""
    return F.expr(f"array_distinct(transform(regexp_extract_all({text}, r'{PARAGRAPH}', 0), p -> xxhash64(p)))")


def _peeled(table: str, bits: int) -> str:
    """(only in the first, only in the second) of the signed digests ``table``; null where peeling gets stuck.

    Three hash functions, each with 2 ** ``bits`` cells of its own: the digest's
    bits from ``r`` up.  A cell holds the signed count, and the digests and
    their checksums added by exclusive or.
    """
    last = (1 << bits) - 1
    cells = f"""flatten(transform(array(0, 13, 26), r -> transform(
        array(transform({table}, x -> named_struct('s', x.s, 'k', x.k, 'p', shiftright(x.k, r) & {last}L))),
        placed -> transform(sequence(0L, {last}L), p -> aggregate(
            filter(placed, x -> x.p = p), named_struct('n', 0, 'k', 0L, 'c', 0L, 'r', r, 'p', p),
            (a, x) -> named_struct('n', a.n + x.s, 'k', a.k ^ x.k, 'c', a.c ^ xxhash64(x.k), 'r', r, 'p', p))))[0]))"""
    single = """array_distinct(transform(filter(state.cells, c -> abs(c.n) = 1 AND xxhash64(c.k) = c.c),
        c -> named_struct('s', c.n, 'k', c.k)))"""
    # The one-element array binds `found`, which would otherwise be computed for every cell.
    step = f"""transform(array({single}), found -> CASE WHEN size(found) = 0 THEN state ELSE named_struct(
        'cells', transform(filter(state.cells, c -> c.n <> 0 OR c.k <> 0), c -> aggregate(
            filter(found, x -> shiftright(x.k, c.r) & {last}L = c.p), c,
            (a, x) -> named_struct('n', a.n - x.s, 'k', a.k ^ x.k, 'c', a.c ^ xxhash64(x.k), 'r', a.r, 'p', a.p))),
        'first', state.first + size(filter(found, x -> x.s = 1)),
        'second', state.second + size(filter(found, x -> x.s = -1))) END)[0]"""
    return f"""aggregate(sequence(1, 9), named_struct('cells', {cells}, 'first', 0, 'second', 0),
        (state, i) -> {step},
        state -> CASE WHEN forall(state.cells, c -> c.n = 0 AND c.k = 0 AND c.c = 0)
                      THEN named_struct('first', state.first, 'second', state.second) END)"""


def likeness(first: str, second: str) -> Column:
    """Shared part of two digest columns' union, from 0 to 1; two texts without paragraphs are alike."""
    # Digests are dealt out twice, onto `side` x `side` tables, so that no step looks at all pairs of the two.
    side = f"greatest(1, cast(ceil(sqrt((size({first}) + size({second})) / {DIGESTS_A_TABLE})) as int))"
    signed = f"""concat(transform({first}, k -> named_struct('s', 1, 'k', k)),
                        transform({second}, k -> named_struct('s', -1, 'k', k)))"""
    tries = ", ".join(_peeled("t", bits) for bits in TABLE_BITS)
    apart = f"""aggregate(transform(array(named_struct('all', {signed}, 'side', {side})), d -> flatten(
        transform(sequence(0, d.side - 1), i -> transform(array(filter(d.all, x -> pmod(shiftright(x.k, 40), d.side) = i)), part ->
            transform(sequence(0, d.side - 1), j -> transform(
                array(filter(part, x -> pmod(shiftright(x.k, 50), d.side) = j)), t -> coalesce({tries}))[0]))[0])))[0],
        named_struct('first', 0, 'second', 0),
        (a, d) -> named_struct('first', a.first + d.first, 'second', a.second + d.second))"""
    return F.expr(f"""transform(array({apart}), d -> CASE WHEN size({first}) + d.second = 0 THEN 1D
        ELSE (size({first}) - d.first) / (size({first}) + d.second) END)[0]""")


def fingerprint(digests: str, text: str) -> Column:
    """A text's table of twelve cells and its own digest as hexadecimal text."""
    return F.expr(f"""concat_ws('-', transform(sequence(0, 11), j -> lower(hex(aggregate(
        filter({digests}, k -> pmod(k, 12) = j), 0L, (a, k) -> a ^ k)))), lower(hex(xxhash64({text}))))""")


def with_next_text(docs: DataFrame, block: int = 4096) -> DataFrame:
    """``docs`` (id, text) with ``next_text``, that of the next row by descending id; the first follows the last.

    Rows are grouped by blocks of ids.  Each block also gets the highest row of
    the block below, so only ids are compared across blocks.  Null ids come
    last, equal ids are ordered by text.
    """
    key = F.coalesce("id", F.lit(-(1 << 62)))
    rows = docs.withColumn("_key", key).withColumn("_block", F.floor(F.col("_key") / block))
    tops = rows.groupBy("_block").agg(F.max("_key").alias("_top"))
    up = Window.orderBy("_block")
    lowest = F.min("_block").over(Window.partitionBy())
    guests = staged(tops.select("_top", F.coalesce(F.lead("_block").over(up), lowest).alias("_to")))
    small = guests.limit(SMALL + 1).count() <= SMALL
    placed = rows.join(F.broadcast(guests) if small else guests, F.col("_key") == F.col("_top"), "left").select(
        "id", "text", "_key", F.explode(F.expr(
            "filter(array(struct(false AS guest, _block AS block), struct(true AS guest, _to AS block)), "
            "x -> x.block IS NOT NULL)")).alias("_at"))
    order = Window.partitionBy("_at.block").orderBy("_at.guest", F.desc("_key"), "text")
    return placed.withColumn("next_text", F.lead("text").over(order)).filter("NOT _at.guest").drop("_key", "_at")


def edited_versions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of all texts and of an edited version of each, with their likeness.

    The edited version has its last half replaced by as many characters from
    the start of the next text.  One row per row of ``docs``: id, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next`` (likeness to the edited version and to the next text).
    A null text counts as empty; an only row is its own next.
    """
    rows = with_next_text(docs.select(F.col(id_col).cast("long").alias("id"),
                                      F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    half = F.expr("cast(char_length(text) div 2 as int)")
    return (rows.withColumn("half", half)
            .withColumn("edited", F.expr("concat(substring(text, 1, char_length(text) - half), "
                                         "substring(next_text, 1, half))"))
            .withColumn("own", paragraph_digests("text")).withColumn("other", paragraph_digests("edited"))
            .withColumn("following", paragraph_digests("next_text"))
            .select(F.col("id").alias(id_col), F.char_length("text").cast("long").alias("n_chars"),
                    F.sha2("edited", 256).alias("edited_sha256"), fingerprint("own", "text").alias("fingerprint"),
                    fingerprint("other", "edited").alias("edited_fingerprint"),
                    likeness("own", "other").alias("near_edited"), likeness("own", "following").alias("near_next")))

"""Repair of conversations: the cheapest edits that make roles alternate and turns complete.

A repaired conversation starts with a system turn or none, then holds pairs of a user's turn and
the assistant's answer.  Turns may be kept, given another role, deleted or inserted, each at a
price, so the best repair is a shortest path, found backwards as in the Viterbi algorithm: a vector
holds the cost of repairing the rest after each possible last role.

A conversation may be longer than one task should handle, so it is cut into chunks that run in
parallel without knowing what follows them.  Only differences between the costs of a vector matter,
and few vectors differ by more than a constant.  A chunk therefore starts from each of these, and
runs go on as one as soon as they differ by a constant, mostly after a few turns.  Stitching the
chunks' ends picks the vector that really follows each chunk.  A fix-up pass reruns the chunk from
that vector and traces its edits forwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from laneway.llm.cluster import map_batches
from laneway.session import new_run_dir, remove_own_path

KEEP, REROLE, DELETE, INSERT, UNFINISHED = 0, 1, 2, 5, 5
PRICES = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}

FAULTS = ("blank", "duplicate", "truncated")
SPACES = " \t\n\x0b\f\r"

#: Turns of one chunk at most, as a power of two.
CHUNK_BITS = 16

#: Last role so far: none, system, user or assistant; and the role that an edit may put next.
ROLES = ".sua"
NEXT = {".": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}

#: One letter for each turn: its role, in capitals if it is unfinished, or a digit if it must go.
SOUND, CUT, GONE = "sua?", "SUA!", "0123"

Vector = tuple[int, int, int, int]

STITCHED = pa.schema([("conv_id", pa.int64()), ("chunk", pa.int64()), ("after", pa.int32()), ("last", pa.string())])
EDITS = pa.schema(
    [("conv_id", pa.int64()), ("at", pa.int64()), ("step", pa.int32()), ("edit", pa.string()), ("role", pa.string())]
)
DIGESTS = pa.schema(
    [("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _settled(costs: dict[str, int]) -> Vector:
    """Costs after possible insertions, less their minimum."""
    for _ in ROLES:
        costs = {last: min(cost, INSERT + costs[NEXT[last]]) for last, cost in costs.items()}
    return tuple(cost - min(costs.values()) for cost in costs.values())


END = _settled({".": 0, "s": 99, "u": 99, "a": 0})


@lru_cache(None)
def _moves(after: Vector, turn: str) -> tuple[Vector, dict[str, tuple[str, str]]]:
    """The vector before a turn, and each last role's edits up to and with that turn, and the role they lead to."""
    follows = dict(zip(ROLES, after))
    options = {}
    for last in ROLES:
        found = [(DELETE + follows[last], "D", last)]
        if turn not in GONE:
            extra, role = (UNFINISHED, SOUND[CUT.index(turn)]) if turn in CUT else (0, turn)
            if role == NEXT[last] or last + role == ".s":
                found.append((KEEP + extra + follows[role], "K", role))
            found.append((REROLE + extra + follows[NEXT[last]], "R", NEXT[last]))
        options[last] = found
    # Insertions come first, so a path with one is a letter longer; the least letters win ties.
    for _ in ROLES:
        for last in ROLES:
            inserted = [(INSERT + cost, "I" + edits, to) for cost, edits, to in options[NEXT[last]]]
            options[last] = [min(options[last] + inserted)]
    costs = {last: options[last][0][0] for last in ROLES}
    return _settled(costs), {last: options[last][0][1:] for last in ROLES}


def _vectors() -> list[Vector]:
    """All vectors that can occur, up to a constant."""
    found = [END]
    for vector in found:
        for turn in SOUND + CUT + GONE:
            before = _moves(vector, turn)[0]
            if before not in found:
                found.append(before)
    return found


VECTORS = _vectors()


@lru_cache(1 << 12)
def speculate(turns: str) -> list[tuple[int, str]]:
    """For each vector that may follow the turns, the one before them and the last role for each earlier one."""
    runs = {(vector, ROLES): [start] for start, vector in enumerate(VECTORS)}
    for turn in reversed(turns):
        moved: dict[tuple[Vector, str], list[int]] = {}
        for (vector, exits), starts in runs.items():
            before, edits = _moves(vector, turn)
            leads = "".join(exits[ROLES.index(edits[last][1])] for last in ROLES)
            moved.setdefault((before, leads), []).extend(starts)
        runs = moved
    ends = {start: (VECTORS.index(vector), exits) for (vector, exits), starts in runs.items() for start in starts}
    return [ends[start] for start in range(len(VECTORS))]


@lru_cache(1 << 12)
def trace(turns: str, after: int, last: str) -> tuple[list[str], str]:
    """The edits of each turn, insertions before it included, and the last role behind them."""
    vectors = [VECTORS[after]]
    for turn in reversed(turns):
        vectors.append(_moves(vectors[-1], turn)[0])
    edits = []
    for turn, vector in zip(turns, vectors[-2::-1]):
        letters, last = _moves(vector, turn)[1][last]
        edits.append(letters)
    return edits, last


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns with their place ``at`` among all, by conversation, turn (nulls first), role and text.

    Places of a conversation's turns in one task follow each other without gaps.
    """
    keys = ["conv_id", "turn", "role"]
    rows = turns.select("conv_id", "turn", *(F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")))
    dealt = rows.repartitionByRange(*keys, F.left("text", F.lit(16)))
    return dealt.sortWithinPartitions(*keys, "text").withColumn("at", F.monotonically_increasing_id())


def find_faults(ordered: DataFrame) -> DataFrame:
    """The first fault of each turn, blank, duplicate or truncated, and its letter: conv_id, turn, at, fault, letter."""
    text = F.trim("text", F.lit(SPACES))
    rows = ordered.select(
        "conv_id", "turn", "at", "role", F.sha2("text", 256).alias("digest"),
        (text == "").alias("blank"), (~F.substring(text, -1, 1).isin(".", "!", "?")).alias("cut"),
    )
    firsts = rows.groupBy("conv_id", "role", "digest").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    fault = F.when(F.col("blank"), "blank").when(F.col("new").isNull(), "duplicate").when(F.col("cut"), "truncated")
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("?")
    found = rows.join(firsts, "at", "left").select("conv_id", "turn", "at", role.alias("initial"), fault.alias("fault"))
    letter = F.when(F.col("fault") == "truncated", F.translate("initial", SOUND, CUT))
    letter = letter.when(F.col("fault").isNotNull(), F.translate("initial", SOUND, GONE)).otherwise(F.col("initial"))
    return found.select("conv_id", "turn", "at", "fault", letter.alias("letter"))


def chunked(faults: DataFrame, bits: int) -> DataFrame:
    """Each conversation's turns as strings of letters: conv_id, chunk, at (of its first turn), turns, alone, final, illegal."""
    letters = F.array_sort(F.collect_list(F.struct("at", "letter")))
    chunks = faults.groupBy("conv_id", F.shiftright("at", bits).alias("chunk")).agg(
        F.min("at").alias("at"), F.array_join(F.transform(letters, lambda x: x.letter), "").alias("turns")
    )
    whole = Window.partitionBy("conv_id")
    first, last = F.min("chunk").over(whole), F.max("chunk").over(whole)
    roles = F.translate("turns", CUT + GONE, SOUND + SOUND)
    before = F.lag(F.substring(roles, -1, 1), 1, "").over(whole.orderBy("chunk"))
    line = F.concat(before, roles)
    illegal = F.length(line) - 1 - F.regexp_count(line, F.lit("(?=su|ua|au)"))
    return chunks.select(
        "*", (first == last).alias("alone"), (F.col("chunk") == last).alias("final"), illegal.alias("illegal")
    )


def stitch(chunks: DataFrame) -> DataFrame:
    """The vector behind each chunk and the last role before it: conv_id, chunk, after, last."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [speculate(turns) for turns in batch.column(2).to_pylist()]
            befores = pa.array([[before for before, _ in each] for each in ends], pa.list_(pa.int32()))
            exits = pa.array([[leads for _, leads in each] for each in ends], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], befores, exits], ["conv_id", "chunk", "befores", "exits"])

    schema = "conv_id long, chunk long, befores array<int>, exits array<string>"
    ends = map_batches(chunks.select("conv_id", "chunk", "turns"), run, schema)
    # A conversation brings one such row for each chunk, not for each turn.
    listed = ends.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "befores", "exits"))).alias("ends"))

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                after, afters, last = 0, [], "."
                for end in reversed(row["ends"]):
                    afters.append(after)
                    after = end["befores"][after]
                for end, after in zip(row["ends"], reversed(afters)):
                    out.append({"conv_id": row["conv_id"], "chunk": end["chunk"], "after": after, "last": last})
                    last = end["exits"][after][ROLES.index(last)]
            yield pa.RecordBatch.from_pylist(out, STITCHED)

    return map_batches(listed, join, "conv_id long, chunk long, after int, last string")


def find_edits(chunks: DataFrame) -> DataFrame:
    """The cheapest edits, one row each: conv_id, at, step, edit (K, R, D or I) and the role that R and I give.

    Insertions stand at the turn that they precede, or behind the last one.
    """
    known = chunks.join(stitch(chunks.where("not alone")), ["conv_id", "chunk"], "left").select(
        "conv_id", "at", "turns", "final", F.coalesce("after", F.lit(0)).alias("after"), F.coalesce("last", F.lit(".")).alias("last")
    )

    def listed(conv: int, at: int, turns: str, final: bool, after: int, last: str) -> Iterator[tuple]:
        edits, end = trace(turns, after, last)
        if final and end in "su":
            edits = [*edits[:-1], edits[-1] + ("I" if end == "u" else "II")]
        for place, (letters, turn) in enumerate(zip(edits, turns)):
            for step, edit in enumerate(letters):
                if edit in "RI":
                    last = NEXT[last]
                elif edit == "K":
                    last = turn.lower()
                yield conv, at + place, step, edit, NAMES[last] if edit in "RI" else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in zip(*(column.to_pylist() for column in batch.columns)))
        rows = (row for chunk in chunks for row in listed(*chunk))
        while part := list(islice(rows, 1 << 14)):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*part), EDITS)]
            yield pa.RecordBatch.from_arrays(columns, schema=EDITS)

    return map_batches(known, run, "conv_id long, at long, step int, edit string, role string")


def repair(turns: DataFrame, folder: str, chunk_bits: int = CHUNK_BITS) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Faults of the turns (conv_id, turn, role, text), their chunks, and all edits with what they give.

    The edits have the columns conv_id, at, step, edit, role, text and price; ``at`` and ``step``
    give the order, and rows with the edit D are not part of the repaired conversation.

    Null roles and texts read as one space.  Turns with equal numbers are taken by role and text,
    those without a number come first.  Repeated rows are duplicates, as any turn whose role and
    text occurred before.  Other columns take no part.  A task holds no more than a chunk at a time
    and, of the texts, one batch of rows.  Work tables stay below ``folder``.
    """
    spark = turns.sparkSession

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    ordered = kept(ordered_turns(turns), "ordered")
    faults = kept(find_faults(ordered), "faults")
    chunks = kept(chunked(faults, chunk_bits), "chunks")
    texts = ordered.select("at", F.col("role").alias("old_role"), "text").join(faults.select("at", "fault"), "at")
    prices = F.create_map(*(F.lit(x) for pair in PRICES.items() for x in pair))
    unfinished = F.col("edit").isin("K", "R") & F.coalesce(F.col("fault") == "truncated", F.lit(False))
    edits = find_edits(chunks).join(texts, "at").select(
        "conv_id", "at", "step", "edit", F.coalesce("role", "old_role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"),
        (prices[F.col("edit")] + F.when(unfinished, UNFINISHED).otherwise(0)).alias("price"),
    )
    return faults, chunks, edits


def digests(edits: DataFrame) -> DataFrame:
    """Cost, letters of the edits and SHA-256 of each repaired conversation, read turn by turn.

    Columns conv_id, cost, audit and repaired_sha256, the digest of ``role:text`` lines.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, cost, letters, digest, between = None, 0, [], hashlib.sha256(), b""

        def finished() -> dict:
            return {"conv_id": current, "cost": cost, "audit": "".join(letters), "repaired_sha256": digest.hexdigest()}

        for batch in batches:
            done = []
            for conv, edit, price, turn in zip(*(column.to_pylist() for column in batch.columns)):
                if conv != current:
                    if letters:
                        done.append(finished())
                    current, cost, letters, digest, between = conv, 0, [], hashlib.sha256(), b""
                cost += price
                letters.append(edit)
                if turn is not None:
                    digest.update(between + turn.encode())
                    between = b"\n"
            yield pa.RecordBatch.from_pylist(done, DIGESTS)
        if letters:
            yield pa.RecordBatch.from_pylist([finished()], DIGESTS)

    turn = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    rows = edits.select("conv_id", "at", "step", "edit", "price", turn.alias("turn")).repartition("conv_id")
    rows = rows.sortWithinPartitions("conv_id", "at", "step").select("conv_id", "edit", "price", "turn")
    return map_batches(rows, run, "conv_id long, cost long, audit string, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """Faults, repair costs and a digest of the repaired turns for each conv_id of ``conversations``.

    ``gaps`` counts numbers missing between a conversation's first and last turn, ``illegal`` turns
    whose role cannot follow the one before.  Conversations without turns have zeros, no edits and
    the digest of nothing.
    """
    spark = turns.sparkSession
    folder = new_run_dir(spark, "dialogues")
    faults, chunks, edits = repair(turns, folder, chunk_bits)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"), *(F.count_if(F.col("fault") == name).alias(name) for name in FAULTS)
    )
    illegal = chunks.groupBy("conv_id").agg(F.sum("illegal").alias("illegal"))
    zeros = {name: 0 for name in ("gaps", *FAULTS, "illegal", "cost")}
    report = conversations.select("conv_id").distinct()
    for part in (counts, illegal, digests(edits)):
        report = report.join(part, "conv_id", "left")
    report = report.fillna({**zeros, "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    report.write.parquet(f"{folder}/report")
    for name in ("ordered", "faults", "chunks"):
        remove_own_path(spark, f"{folder}/{name}")
    return spark.read.parquet(f"{folder}/report")

"""Language-model scores of whole texts from a hierarchical Pitman-Yor model learnt on the rest of the corpus.

The model is a Chinese restaurant franchise.  Every word has a restaurant in which the words after it sit at tables; each
table sends one customer to the restaurant that all contexts share, where customers are seated by the same rule.  How many
tables a word has in each is sampled by Gibbs sweeps, and a word's probability is the mean of what the samples predict.
In the shared restaurant a new table has any word with the same chance; a word never seen counts as one more.

The franchise is a table of word pairs.  A pair's seating depends on others only through the total tables of its
restaurant and its word's probability in the shared one, so a sweep sums these up and seats all pairs side by side.  A pair
that occurs once has one table, whatever the rest does, and takes no part in the sweeps.

Words are dealt to classes by their hash, and pairs to cells by the classes of both words, so that neither a frequent word
nor a frequent context meets in one cell.  A sweep passes sums from cells to classes and totals back, for the words of each
cell only.  Texts are kept in chunks; at the end each chunk is told what became of its words and of its repeated pairs.
The number of classes grows with the square root of the corpus, and with it what one task holds of a class.

Null texts count as empty; an empty text is one end token.  Repeated rows count as often as they occur and are scored
alike.  Rows without an id are learnt from.  Other columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hazardlens.llm.common import forget, read, stored
from hazardlens.llm.wordhash import word_hashes

END = np.uint64(0x5EED)
CHUNK_WORDS = 4_000_000
CELL_BYTES = 8_000_000
STRENGTH = 1.0
BURN_IN, SAMPLES = 2, 3


def pack(values: np.ndarray) -> bytes:
    """An array as compressed bytes; bytes of equal weight stand together, since the high ones are mostly alike."""
    planes = np.ascontiguousarray(np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T)
    return planes.nbytes.to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes.nbytes else b"")


def unpack(data: pa.Scalar, kind: type) -> np.ndarray:
    data = data.as_py()
    size = int.from_bytes(data[:8], "little")
    if not size:
        return np.empty(0, kind)
    planes = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _rows(rows: list[dict], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist(rows, schema)


def _schema(**kinds: str) -> tuple[str, pa.Schema]:
    """The same columns for Spark and for Arrow."""
    arrow = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64(), "binary": pa.binary()}
    return ", ".join(f"{c} {k}" for c, k in kinds.items()), pa.schema([(c, arrow[k]) for c, k in kinds.items()])


def _class_of(words: np.ndarray, classes: int) -> np.ndarray:
    """The class of each word; sorted words have sorted classes."""
    return ((words >> np.uint64(32)) * np.uint64(classes)) >> np.uint64(32)


def chunks_of(docs: DataFrame) -> DataFrame:
    """Texts of rows (doc_id, text, held_out) in chunks: their distinct words, and the number of each token's word.

    ``counts`` has the occurrences of each distinct word in texts to learn from.
    """
    kind = dict(docs.dtypes)["doc_id"]
    names = ["chunk", "doc_ids", "held_out", "lengths", "words", "counts", "tokens"]

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, ids, held, texts, size = TaskContext.get().partitionId() << 32, [], [], [], 0

        def row() -> pa.RecordBatch:
            own, lengths = pa.concat_arrays(ids), np.array([len(t) for t in texts])
            words, tokens = np.unique(np.concatenate(texts), return_inverse=True)
            train = np.repeat(~np.array(held), lengths)
            values = [pack(x) for x in (lengths, words, np.bincount(tokens[train], minlength=len(words)), tokens.astype(np.uint32))]
            return pa.record_batch([pa.array([chunk]), pa.ListArray.from_arrays(pa.array([0, len(own)], pa.int32()), own),
                                    pa.array([held], pa.list_(pa.bool_())), *[pa.array([v], pa.binary()) for v in values]], names)

        for batch in batches:
            start = 0
            for i, (text, out) in enumerate(zip(batch["text"], batch["held_out"].to_pylist(), strict=True)):
                texts.append(np.append(word_hashes(text.as_py()), END))
                held.append(bool(out))
                size += len(texts[-1])
                if size >= CHUNK_WORDS:
                    ids.append(batch["doc_id"].slice(start, i + 1 - start))
                    yield row()
                    chunk, ids, held, texts, size, start = chunk + 1, [], [], [], 0, i + 1
            if start < len(batch):
                ids.append(batch["doc_id"].slice(start))
        if texts:
            yield row()

    return docs.select("doc_id", "text", "held_out").mapInArrow(
        made, f"chunk long, doc_ids array<{kind}>, held_out array<boolean>, lengths binary, words binary, counts binary, tokens binary")


def _pair_keys(words: np.ndarray, tokens: np.ndarray, classes: int) -> np.ndarray:
    """A number for each token and the one before it, in the order of cells, then of contexts, then of words."""
    kinds, own = np.uint64(len(words)), _class_of(words, classes)
    tokens = tokens.astype(np.uint64)
    before = np.concatenate([[np.searchsorted(words, END)], tokens[:-1]]).astype(np.uint64)  # a text's first word follows the last one's end
    return ((own[before] * np.uint64(classes) + own[tokens]) * kinds + before) * kinds + tokens


def _pairs(keys: np.ndarray, kinds: int, classes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The contexts and words of sorted keys, and where each cell starts."""
    rest, word = np.divmod(keys, np.uint64(kinds))
    starts = np.searchsorted(keys, np.arange(classes**2 + 1, dtype=np.uint64) * np.uint64(kinds) ** np.uint64(2))
    return rest % np.uint64(kinds), word, starts


def _held(row: dict[str, pa.Scalar], lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.array(row["held_out"].as_py(), bool), lengths)


def _cells(chunks: DataFrame, classes: int) -> DataFrame:
    """Word pairs by cell (a, b): those that occur more than once, and for each chunk which of its pairs others have too."""
    sent, sent_rows = _schema(a="int", b="int", chunk="long", before="binary", runs="binary", word="binary", n="binary")
    made, made_rows = _schema(a="int", b="int", chunk="long", before="binary", word="binary", u="binary", w="binary", total="binary",
                              at="binary", which="binary", once="long", twice="long")

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {c: batch[c][i] for c in batch.schema.names}
                words, tokens = unpack(row["words"], np.uint64), unpack(row["tokens"], np.uint32)
                keys = _pair_keys(words, tokens, classes) * np.uint64(2) + _held(row, unpack(row["lengths"], np.int64))
                keys.sort()
                train, keys = 1 - (keys & np.uint64(1)).astype(np.int64), keys >> np.uint64(1)
                first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
                n = np.add.reduceat(train, first).astype(np.uint32)
                before, word, starts = _pairs(keys[first], len(words), classes)
                rows = []
                for cell in np.flatnonzero(np.diff(starts)):
                    part = slice(starts[cell], starts[cell + 1])
                    u = before[part]
                    new = np.flatnonzero(np.concatenate([[True], u[1:] != u[:-1]]))
                    rows.append({"a": cell // classes, "b": cell % classes, "chunk": row["chunk"].as_py(), "before": pack(words[u[new]]),
                                 "runs": pack(np.diff(np.append(new, len(u))).astype(np.uint32)), "word": pack(words[word[part]]),
                                 "n": pack(n[part])})
                yield from _rows(rows, sent_rows).to_batches()

    def met(table: pa.Table) -> pa.Table:
        column = lambda c, kind: [unpack(x, kind) for x in table[c]]
        u = np.concatenate([np.repeat(x, r) for x, r in zip(column("before", np.uint64), column("runs", np.uint32), strict=True)])
        words, counts = column("word", np.uint64), column("n", np.uint32)
        w, n = np.concatenate(words), np.concatenate(counts).astype(np.int64)
        order = np.lexsort((w, u))
        u, w = u[order], w[order]
        new = np.concatenate([[True], (u[1:] != u[:-1]) | (w[1:] != w[:-1])])
        first = np.flatnonzero(new)
        total = np.add.reduceat(n[order], first)
        pair = np.empty(len(order), np.int64)
        pair[order] = np.cumsum(new) - 1
        many = total > 1
        number = np.where(many, np.cumsum(many) - 1, -1)
        before, ui = np.unique(u[first[many]], return_inverse=True)
        word, wi = np.unique(w[first[many]], return_inverse=True)
        a, b = table["a"][0].as_py(), table["b"][0].as_py()
        rows = [{"a": a, "b": b, "before": pack(before), "word": pack(word), "u": pack(ui.astype(np.uint32)), "w": pack(wi.astype(np.uint32)),
                 "total": pack(total[many]), "once": int((total == 1).sum()), "twice": int((total == 2).sum())}]
        start = 0
        for chunk, own in zip(table["chunk"].to_pylist(), counts, strict=True):
            which = pair[start: start + len(own)]
            told = np.flatnonzero((total[which] > 1) | (total[which] != own))
            rows.append({"a": a, "b": b, "chunk": chunk, "at": pack(np.diff(told, prepend=0)), "which": pack(np.diff(number[which[told]], prepend=0))})
            start += len(own)
        return _rows(rows, made_rows)

    return chunks.select("chunk", "held_out", "lengths", "words", "tokens").mapInArrow(dealt, sent).groupBy("a", "b").applyInArrow(met, made)


def _word_lists(chunks: DataFrame, classes: int) -> DataFrame:
    """The distinct words of each chunk with their counts, by class."""
    spark, arrow = _schema(k="int", chunk="long", words="binary", n="binary")

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk, words, n in zip(*batch.columns, strict=True):
                words, n = unpack(words, np.uint64), unpack(n, np.int64)
                starts = np.searchsorted(_class_of(words, classes), np.arange(classes + 1, dtype=np.uint64))
                yield from _rows([{"k": k, "chunk": chunk.as_py(), "words": pack(words[x:y]), "n": pack(n[x:y])}
                                  for k, (x, y) in enumerate(zip(starts[:-1], starts[1:], strict=True)) if y > x], arrow).to_batches()

    return chunks.select("chunk", "words", "counts").mapInArrow(dealt, spark)


def _vocabulary(lists: DataFrame) -> DataFrame:
    """The distinct words of each class, with their counts; and how many words occur at all, once and twice."""
    spark, arrow = _schema(k="int", words="binary", n="binary", kinds="long", once="long", twice="long", tokens="long")

    def merged(table: pa.Table) -> pa.Table:
        words, which = np.unique(np.concatenate([unpack(x, np.uint64) for x in table["words"]]), return_inverse=True)
        n = np.bincount(which, np.concatenate([unpack(x, np.int64) for x in table["n"]])).astype(np.int64)
        return _rows([{"k": table["k"][0].as_py(), "words": pack(words), "n": pack(n), "kinds": int((n > 0).sum()),
                       "once": int((n == 1).sum()), "twice": int((n == 2).sum()), "tokens": int(n.sum())}], arrow)

    return lists.groupBy("k").applyInArrow(merged, spark)


def seat(n: np.ndarray, pull: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """A sample of the tables that ``n`` customers of each pair take, where ``pull`` is the weight of a new table.

    Customers are seated one at a time at first, then in steps of a twentieth of those seated.
    """
    tables, at = np.ones(len(n)), np.flatnonzero(n > 1)
    n, pull, seated, own = n[at].astype(float), pull[at], np.ones(len(at)), np.ones(len(at))
    while len(at):
        step = np.minimum(np.maximum(1, seated // 20), n - seated)
        own += rng.binomial(step.astype(np.int64), pull / (pull + seated - discount * own))
        seated += step
        done = seated >= n
        if done.any():
            tables[at[done]] = own[done]
            at, n, pull, seated, own = (x[~done] for x in (at, n, pull, seated, own))
    return tables


def _discount(one: int | None, two: int | None) -> float:
    return min(0.95, max(0.05, (one or 0) / max(1, (one or 0) + 2 * (two or 0))))


def _seated_words(words: DataFrame, seats: DataFrame, sweep: int, discount: float, new: float) -> DataFrame:
    """The shared restaurant: a customer for each table of the contexts, seated by the same rule.

    Returns a row for each class, and one for each cell and side with what it needs to know of its contexts or words.
    """
    spark, arrow = _schema(k="int", a="int", b="int", side="int", tables="binary", sent="binary", own="binary", customers="double", seated="double")
    side = lambda i, k, keys, less: seats.select(F.col(k).alias("k"), "a", "b", F.lit(i).alias("side"), F.col(keys).alias("keys"), F.col(less).alias("less"))
    sums = side(0, "a", "before", "less_before").unionByName(side(1, "b", "word", "less_word"))

    def met(own: pa.Table, cells: pa.Table) -> pa.Table:
        k, words, n = own["k"][0].as_py(), unpack(own["words"][0], np.uint64), unpack(own["n"][0], np.int64)
        places, totals = [], [n.copy(), n.copy()]  # every customer has a table of its own but for these
        for i, keys, less in zip(cells["side"].to_pylist(), cells["keys"], cells["less"], strict=True):
            places.append(np.searchsorted(words, unpack(keys, np.uint64)))
            totals[i][places[-1]] -= unpack(less, np.int64)
        tables, sent = totals
        taken = np.where(sent > 0, seat(sent, np.full(len(sent), new), discount, np.random.default_rng([0, sweep, k])), 0).astype(np.int64)
        rows = [{"k": k, "tables": pack(tables), "sent": pack(sent), "own": pack(taken), "customers": float(sent.sum()), "seated": float(taken.sum())}]
        for a, b, i, at in zip(cells["a"].to_pylist(), cells["b"].to_pylist(), cells["side"].to_pylist(), places, strict=True):
            rows.append({"k": k, "a": a, "b": b, "side": i} | ({"sent": pack(sent[at]), "own": pack(taken[at])} if i else {"tables": pack(tables[at])}))
        return _rows(rows, arrow)

    return words.select("k", "words", "n").groupBy("k").cogroup(sums.groupBy("k")).applyInArrow(met, spark)


_SEATS = {"a": "int", "b": "int", "before": "binary", "less_before": "binary", "word": "binary", "less_word": "binary", "tables": "binary"}


def _seats_row(cell: dict[str, pa.Scalar], tables: np.ndarray) -> dict:
    """The tables of a cell's pairs, and for each context and word how many customers joined others at theirs."""
    less = unpack(cell["total"], np.int64) - tables
    added = lambda side: pack(np.bincount(unpack(cell[side], np.uint32), less).astype(np.int64))
    return {"a": cell["a"].as_py(), "b": cell["b"].as_py(), "before": cell["before"].as_py(), "less_before": added("u"),
            "word": cell["word"].as_py(), "less_word": added("w"), "tables": pack(tables)}


def _first_seats(cells: DataFrame) -> DataFrame:
    """One table for each pair."""
    spark, arrow = _schema(**_SEATS)

    def made(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                cell = {c: batch[c][i] for c in batch.schema.names}
                yield from _rows([_seats_row(cell, np.ones(len(unpack(cell["total"], np.int64)), np.int64))], arrow).to_batches()

    return cells.mapInArrow(made, spark)


def _seated_pairs(cells: DataFrame, told: DataFrame, sweep: int, discount: float, shared: tuple[float, float, float]) -> DataFrame:
    """A new sample of the tables of all pairs."""
    spark, arrow = _schema(**_SEATS)

    def met(cell: pa.Table, told: pa.Table) -> pa.Table:
        cell = {c: cell[c][0] for c in cell.column_names}
        contexts, words = (told["side"].to_pylist().index(side) for side in (0, 1))
        back = _back(unpack(told["sent"][words], np.int64), unpack(told["own"][words], np.int64), *shared)
        pull = (STRENGTH + discount * unpack(told["tables"][contexts], np.int64))[unpack(cell["u"], np.uint32)] * back[unpack(cell["w"], np.uint32)]
        rng = np.random.default_rng([1, sweep, cell["a"].as_py(), cell["b"].as_py()])
        return _rows([_seats_row(cell, seat(unpack(cell["total"], np.int64), pull, discount, rng).astype(np.int64))], arrow)

    return cells.groupBy("a", "b").cogroup(told.groupBy("a", "b")).applyInArrow(met, spark)


def _back(sent: np.ndarray, own: np.ndarray, discount: float, new: float, customers: float) -> np.ndarray:
    """The probability of words in the shared restaurant."""
    return (sent - discount * own + new) / (STRENGTH + customers)


def _told_pairs(cells: DataFrame, links: DataFrame, samples: list[DataFrame], classes: int) -> DataFrame:
    """For each chunk and cell: which pairs occur elsewhere too, their totals, and their tables summed over the samples."""
    spark, arrow = _schema(chunk="long", part="int", at="binary", x="binary", y="binary")
    rows = cells.select("a", "b", "total").unionByName(links.select("a", "b", "chunk", "at", "which"), allowMissingColumns=True)
    for seats in samples:
        rows = rows.unionByName(seats.select("a", "b", "tables"), allowMissingColumns=True)

    def met(table: pa.Table) -> pa.Table:
        column = lambda c, kind: [unpack(x, kind) for x in table[c] if x.is_valid]
        # The last place is for pairs that occur once, in another chunk.
        total, tables = np.append(column("total", np.int64)[0], 1), np.append(np.sum(column("tables", np.int64), axis=0), SAMPLES)
        part, out = table["a"][0].as_py() * classes + table["b"][0].as_py(), []
        for chunk, at, which in zip(table["chunk"].to_pylist(), table["at"], table["which"], strict=True):
            if chunk is not None:
                which = np.cumsum(unpack(which, np.int64))
                out.append({"chunk": chunk, "part": part, "at": at.as_py(), "x": pack(total[which]), "y": pack(tables[which].astype(np.int64))})
        return _rows(out, arrow)

    return rows.groupBy("a", "b").applyInArrow(met, spark)


def _told_words(words: DataFrame, lists: DataFrame, samples: list[tuple[DataFrame, tuple[float, float, float]]]) -> DataFrame:
    """For each chunk and class: its words' counts, tables as contexts and shared probabilities, the latter two for each sample."""
    spark, arrow = _schema(chunk="long", part="int", at="binary", x="binary", y="binary")
    rows = words.select("k", "words", "n").unionByName(lists.select("k", "chunk", "words"), allowMissingColumns=True)
    for i, (state, _) in enumerate(samples):
        rows = rows.unionByName(state.select("k", F.lit(i).alias("sample"), "tables", "sent", "own"), allowMissingColumns=True)
    shared = [x for _, x in samples]

    def met(table: pa.Table) -> pa.Table:
        tables, back, lists = [None] * SAMPLES, [None] * SAMPLES, []
        for row in range(len(table)):
            x = {c: table[c][row] for c in table.column_names}
            if (i := x["sample"].as_py()) is not None:
                tables[i] = unpack(x["tables"], np.int64)
                back[i] = _back(unpack(x["sent"], np.int64), unpack(x["own"], np.int64), *shared[i])
            elif x["chunk"].is_valid:
                lists.append((x["chunk"].as_py(), x["words"]))
            else:
                words, n = unpack(x["words"], np.uint64), unpack(x["n"], np.int64)
        out = []
        for chunk, own in lists:
            at = np.searchsorted(words, unpack(own, np.uint64))
            out.append({"chunk": chunk, "part": -1 - table["k"][0].as_py(), "at": pack(n[at]),
                        "x": pack(np.concatenate([t[at] for t in tables])), "y": pack(np.concatenate([p[at] for p in back]))})
        return _rows(out, arrow)

    return rows.groupBy("k").applyInArrow(met, spark)


def score(docs: DataFrame) -> DataFrame:
    """Scores for rows (doc_id, text, held_out): log10 probabilities under the model and under smoothed word counts.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    classes = max(4, math.isqrt(size // CELL_BYTES))
    chunks = stored(chunks_of(docs), "chunks")
    words = stored(_vocabulary(_word_lists(chunks, classes)), "vocabulary")
    pairs = stored(_cells(chunks, classes), "pairs")
    cells, links = pairs.filter("chunk is null").drop("chunk", "at", "which"), pairs.filter("chunk is not null")
    kinds = words.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("kinds", "once", "twice", "tokens")]).first()
    sums = cells.agg(F.sum("once").alias("once"), F.sum("twice").alias("twice")).first()
    discount, shared_discount = _discount(sums["once"], sums["twice"]), _discount(kinds["once"], kinds["twice"])
    new_table = lambda tables: (STRENGTH + shared_discount * tables) / (kinds["kinds"] + 1)

    seats, shared_tables, samples = stored(_first_seats(cells), "seats"), kinds["kinds"], []
    for sweep in range(BURN_IN + SAMPLES):
        state = stored(_seated_words(words, seats, sweep, shared_discount, new_table(shared_tables)), "shared")
        customers, shared_tables = (x or 0.0 for x in state.agg(F.sum("customers"), F.sum("seated")).first())
        shared = (shared_discount, new_table(shared_tables), customers)
        # What a sample predicts follows from its tables and the totals of the same moment.
        old = (seats, state)
        if sweep >= BURN_IN:
            samples.append((seats, state, shared))
        if sweep < BURN_IN + SAMPLES - 1:
            seats = stored(_seated_pairs(cells, state.filter("a is not null"), sweep, discount, shared), "seats")
        if sweep < BURN_IN:
            for table in old:
                forget(table)
        # Spark deletes the shuffle files of past sweeps once the driver's JVM has dropped what refers to them.
        spark.sparkContext._jvm.System.gc()

    told = _told_pairs(cells, links, [s for s, _, _ in samples], classes).unionByName(
        _told_words(words, _word_lists(chunks, classes), [(s.filter("a is null"), x) for _, s, x in samples]))
    n_kinds, n_tokens = kinds["kinds"], kinds["tokens"]
    kind = docs.select("doc_id").schema[0].dataType.simpleString()
    names = ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"]

    def scored(own: pa.Table, told: pa.Table) -> pa.Table:
        row = {c: own[c][0] for c in own.column_names}
        words, tokens, lengths = unpack(row["words"], np.uint64), unpack(row["tokens"], np.uint32), unpack(row["lengths"], np.int64)
        keys, pair = np.unique(_pair_keys(words, tokens, classes), return_inverse=True)
        before, word, starts = _pairs(keys, len(words), classes)
        total = np.bincount(pair[~_held(row, lengths)], minlength=len(keys)).astype(float)
        tables = total.copy()
        parts = {part: i for i, part in enumerate(told["part"].to_pylist())}
        for part, i in parts.items():
            if part >= 0:
                at = starts[part] + np.cumsum(unpack(told["at"][i], np.int64))
                total[at], tables[at] = unpack(told["x"][i], np.int64), unpack(told["y"][i], np.int64) / SAMPLES
        lists = [parts[part] for part in sorted((p for p in parts if p < 0), reverse=True)]
        n = np.concatenate([unpack(told["at"][i], np.int64) for i in lists])
        join = lambda c, kind: np.concatenate([unpack(told[c][i], kind).reshape(SAMPLES, -1) for i in lists], axis=1)
        odds = total - discount * tables
        for context_tables, back in zip(join("x", np.int64), join("y", np.float64), strict=True):
            odds += (STRENGTH + discount * context_tables[before]) * back[word] / SAMPLES
        first = np.cumsum(lengths) - lengths
        added = lambda values: pa.array(np.add.reduceat(values, first))
        base = np.log10((n + 0.5) / (n_tokens + 0.5 * (n_kinds + 1)))
        return pa.table([own["doc_ids"].combine_chunks().flatten(), own["held_out"].combine_chunks().flatten(), pa.array(lengths),
                         added((n > 0).astype(np.int64)[tokens]), pa.array(np.full(len(lengths), n_tokens, np.int64)), added(base[tokens]),
                         added(np.log10(odds / (STRENGTH + n[before]))[pair])], names)

    return chunks.drop("counts").groupBy("chunk").cogroup(told.groupBy("chunk")).applyInArrow(
        scored, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document with a model learnt from four fifths of them, by a checksum of the id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return score(read(spark, folder, "documents").select("doc_id", "text", held_out.alias("held_out")))

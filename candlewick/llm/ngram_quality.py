"""Text quality by the perplexity of Kneser-Ney language models of trusted text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from candlewick.llm.frames import packed, settled, unit_hash, unpacked

ORDER = 4
#: Bytes of a character in an n-gram.
WIDE = 4
#: Documents are dealt into parts of about this many characters, which share what they look up.
PART_CHARS = 8_000_000
#: What a document counts besides its characters when parts are cut.
ROW_CHARS = 100
#: Characters whose n-grams are coded together.
BLOCK_CHARS = 500_000


def ranked(codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different codes in order, and the place of each code among them; all are below ``size``."""
    if size > 16 * len(codes):  # a table of all codes would cost more than sorting
        return np.unique(codes, return_inverse=True)
    place = np.zeros(size, np.int32)
    place[codes] = 1
    found = np.flatnonzero(place)
    place[found] = np.arange(len(found))
    return found, place[codes]


def ngrams(texts: list[str]) -> tuple[pa.Array, np.ndarray]:
    """The different n-grams of real characters, and which of them ends at each character; spaces precede each text."""
    before = " " * (ORDER - 1)
    points = np.frombuffer("".join(before + t for t in texts).encode("utf-32-le", "replace"), "<u4")
    ends = np.cumsum([len(t) + ORDER - 1 for t in texts])
    own = np.ones(len(points), bool)
    for k in range(ORDER - 1):
        own[np.concatenate(([0], ends[:-1])) + k] = False
    letters, letter = ranked(points, 0x110000)
    pairs, pair = ranked(letter[:-1].astype(np.int64) * len(letters) + letter[1:], len(letters) ** 2)
    codes = (pair[:-2].astype(np.int64) * len(pairs) + pair[2:])[own[ORDER - 1 :]]
    found, which = ranked(codes, len(pairs) ** 2)
    halves = [pairs[found // len(pairs)], pairs[found % len(pairs)]]
    spelled = np.column_stack([letters[x] for h in halves for x in (h // len(letters), h % len(letters))]).astype("<u4")
    fixed = pa.Array.from_buffers(pa.binary(ORDER * WIDE), len(found), [None, pa.py_buffer(spelled.tobytes())])
    return fixed.cast(pa.binary()), which


def dealt(docs: DataFrame) -> DataFrame:
    """``docs`` (``part`` and others) as compressed blocks of rows, so that moving them to their part costs little."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
        for batch in batches:
            part = batch.column("part").to_numpy()
            order = np.argsort(part, kind="stable")
            values, starts = np.unique(part[order], return_index=True)
            packs = []
            for at in np.split(order, starts[1:]):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as out:
                    out.write_batch(batch.take(pa.array(at)))
                packs.append(sink.getvalue().to_pybytes())
            yield pa.RecordBatch.from_arrays([pa.array(values, pa.int32()), pa.array(packs, pa.binary())], ["part", "rows"])

    return docs.mapInArrow(pack, "part int, rows binary")


def opened(packs: pa.Table) -> pa.Table:
    """The rows of all blocks of a part."""
    return pa.concat_tables(pa.ipc.open_stream(rows.as_buffer()).read_all() for rows in packs.column("rows"))


def by_language(langs: pa.ChunkedArray, texts: pa.ChunkedArray) -> Iterator[tuple[str, np.ndarray, np.ndarray, list[str]]]:
    """Texts that aren't empty in blocks of one language: with their positions and lengths."""
    lengths = pc.fill_null(pc.utf8_length(texts), 0).to_numpy().astype(np.int64)
    for lang in langs.unique().to_pylist():
        at = np.flatnonzero(pc.equal(langs, lang).to_numpy() & (lengths > 0))
        cuts = np.flatnonzero(np.diff(np.cumsum(lengths[at]) // BLOCK_CHARS)) + 1
        for some in np.split(at, cuts):
            if len(some):
                yield lang, some, lengths[some], texts.take(pa.array(some)).to_pylist()


def language_places(texts: DataFrame) -> DataFrame:
    """The ``size`` of each language, and the sizes of all languages ``before`` it."""
    sizes = texts.groupBy("lang").agg(F.sum(F.coalesce(F.length("text"), F.lit(0)) + F.lit(ROW_CHARS).cast("long")).alias("size"))
    earlier = Window.orderBy("lang").rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))


def ngram_counts(packs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Every n-gram of each part and language, with how often it occurs in trusted texts (``n``, may be 0)."""

    def count(packs: pa.Table, ids: pa.Table) -> pa.Table:
        schema = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("gram", pa.binary()), ("n", pa.int64())])
        found = []
        if len(packs):
            rows = opened(packs)
            trusted = pc.is_in(rows["doc_id"], value_set=ids["doc_id"].combine_chunks()).to_numpy()
            for lang, at, lengths, texts in by_language(rows["lang"], rows["text"]):
                grams, which = ngrams(texts)
                n = np.bincount(which[np.repeat(trusted[at], lengths)], minlength=len(grams))
                found.append(pa.table({"lang": pa.array([lang] * len(grams), pa.string()), "gram": grams, "n": n}))
        pa.default_memory_pool().release_unused()
        if not found:
            return schema.empty_table()
        total = pa.concat_tables(found).group_by(["lang", "gram"]).aggregate([("n", "sum")])
        part = pa.array(np.full(len(total), packs["part"][0].as_py(), np.int32))
        return pa.table([part, total["lang"], total["gram"], total["n_sum"]], schema=schema)

    return packs.groupBy("part").cogroup(trusted_ids.groupBy("part")).applyInArrow(count, "part int, lang string, gram binary, n long")


def kneser_ney(counts: DataFrame) -> DataFrame:
    """Bits that each n-gram's last character needs after the others, by language.

    ``counts`` has ``lang`` (not NULL), ``gram`` and ``n``; n-grams to be
    looked up that trusted text lacks are there with 0.  Interpolated modified
    Kneser-Ney smoothing: counts of one, two, and three or more lose different
    discounts, and what is taken away goes to the next shorter context.
    Shorter n-grams count how many different characters precede them, not how
    often they occur.  For an n-gram that occurs once, ``strange`` is what it
    would need without that occurrence; for others it equals ``bits``.
    """
    levels = [counts.select("lang", "gram", "n")]
    for k in range(ORDER - 1, 0, -1):
        shorter = levels[-1].groupBy("lang", F.substring("gram", WIDE + 1, k * WIDE).alias("gram"))
        levels.append(shorter.agg(F.count_if(F.col("n") > 0).alias("n")))
    lower = None
    for k, level in enumerate(reversed(levels), 1):
        n = [max(1, x) for x in level.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first()]
        y = n[0] / (n[0] + 2 * n[1])
        discounts = np.clip([i - (i + 1) * y * n[i] / n[i - 1] for i in (1, 2, 3)], 0.1, [0.9, 1.8, 2.7]).tolist()
        taken = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, discounts[0]).when(F.col("n") == 2, discounts[1]).otherwise(discounts[2])
        context = Window.partitionBy("lang", F.substring("gram", 1, (k - 1) * WIDE))
        total = F.sum("n").over(context)
        level = level.withColumns({"own": F.col("n") - taken, "left": F.sum(taken).over(context), "total": total, "kinds": F.count("*").over(context)})
        if lower is None:
            level = level.withColumn("below", 1 / F.col("kinds"))
        else:
            level = level.withColumn("suffix", F.substring("gram", WIDE + 1, (k - 1) * WIDE)).join(lower, ["lang", "suffix"])
        p = F.when(F.col("total") > 0, (F.col("own") + F.col("left") * F.col("below")) / F.greatest("total", F.lit(1))).otherwise(F.col("below"))
        rest = (F.col("left") - discounts[0]) / F.greatest(F.col("total") - 1, F.lit(1))
        without = F.when(F.col("n") != 1, p).when(F.col("total") > 1, rest * F.col("below")).otherwise(F.col("below"))
        level = level.select("lang", "gram", "n", p.alias("p"), without.alias("without"))
        lower = level.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("below"))
    bits = {name: -F.log2(F.greatest(p, F.lit(1e-12))) for name, p in (("bits", "p"), ("strange", "without"))}
    return level.select("lang", "gram", "n", *(b.alias(name) for name, b in bits.items()))


def text_bits(packs: DataFrame, bits: DataFrame, row: StructType, text: str) -> DataFrame:
    """The packed rows with the ``bits``, ``strange`` bits and ``chars`` of their texts, by the n-grams that each part looks up."""

    def score(packs: pa.Table, known: pa.Table) -> pa.Table:
        rows = opened(packs)
        total, chars = {"bits": np.zeros(len(rows)), "strange": np.zeros(len(rows))}, np.zeros(len(rows), np.int64)
        for lang, at, lengths, texts in by_language(rows["lang"], pc.struct_field(rows["row"], [text])):
            grams, which = ngrams(texts)
            mine = known.filter(pc.equal(known["lang"], lang))
            place = pc.index_in(grams, value_set=mine["gram"].combine_chunks()).to_numpy()
            for name, sums in total.items():
                sums[at] = np.add.reduceat(mine[name].to_numpy()[place][which], np.cumsum(lengths) - lengths)
            chars[at] = lengths
        pa.default_memory_pool().release_unused()  # idle workers keep what they hold
        rows = rows.drop_columns("part")
        for name, values in (total | {"chars": chars}).items():
            rows = rows.append_column(name, pa.array(values))
        return rows

    both = packs.groupBy("part").cogroup(bits.groupBy("part"))
    return both.applyInArrow(score, StructType([*row.fields]).add("bits", "double").add("strange", "double").add("chars", "long"))


def judged(docs: DataFrame, labels: DataFrame, slack: float = 2.0, prior_chars: int = 100) -> DataFrame:
    """``docs`` packed as ``row``, with ``perplexity``, ``threshold`` and ``kept``.

    Documents are dealt into parts, each of one language as far as possible,
    since texts of one language share most n-grams.  Each part sends every
    n-gram it holds once, the sharded counts of all parts are joined to them,
    and the part gets back what its texts look up: nothing that grows with the
    corpus is held in one place.  Short texts vary by chance, so each text is
    joined by ``prior_chars`` characters of typical text.
    """
    ids = labels.where("quality = 1 and doc_id is not null").select(F.col("doc_id").cast(docs.schema["doc_id"].dataType)).distinct()
    lang = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("lang")  # a NULL language is one of its own
    places = settled(language_places(docs.select(lang, "text")), "language_places")
    spread = F.when(F.col("doc_id").isNull(), unit_hash(F.col("text"))).otherwise(unit_hash(F.col("doc_id"))).alias("spread")

    def in_parts(rows: DataFrame) -> DataFrame:
        part = F.floor((F.col("before") + F.col("spread") * F.col("size")) / PART_CHARS).cast("int")
        return rows.join(F.broadcast(places), "lang").select(part.alias("part"), *(c for c in rows.columns if c != "spread"))

    trusted = in_parts(docs.select("doc_id", lang, spread)).select("part", "doc_id").join(ids, "doc_id", "left_semi")
    counts = ngram_counts(dealt(in_parts(docs.select("doc_id", lang, "text", spread))), trusted)
    counts = settled(counts, "ngram_counts")
    model = settled(kneser_ney(counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))), "ngram_bits")
    if model.where("n > 0").isEmpty():
        nothing = F.lit(None).cast("double")
        return docs.select(packed(docs).alias("row"), nothing.alias("perplexity"), nothing.alias("threshold"), F.lit(True).alias("kept"))
    typical = F.coalesce(F.try_divide(F.sum(F.col("n") * F.col("bits")), F.sum("n")), F.avg("bits"))
    typical = settled(model.groupBy("lang").agg(typical.alias("typical")), "typical_bits")

    rows = in_parts(docs.select(packed(docs).alias("row"), "doc_id", lang, spread))
    wanted = counts.select("part", "lang", "gram").join(model.select("lang", "gram", "bits", "strange"), ["lang", "gram"])
    text = next(c for c in docs.columns if c.lower() == "text")
    rows = text_bits(dealt(rows), wanted, rows.drop("part").schema, text).join(F.broadcast(typical), "lang", "left")
    perplexity = lambda bits: F.when(
        F.col("chars") > 0, F.pow(F.lit(2.0), (F.col(bits) + prior_chars * F.col("typical")) / (F.col("chars") + prior_chars))
    )
    rows = rows.select("row", "doc_id", "lang", perplexity("bits").alias("perplexity"), perplexity("strange").alias("as_new"))
    # the model knows trusted texts by heart: limits for other texts come from how it would see them anew
    middle, high = (F.log2(F.percentile_approx("as_new", q, 10_000)) for q in (0.5, 0.99))
    limits = rows.select("doc_id", "lang", "as_new").join(ids, "doc_id").groupBy("lang")
    limits = limits.agg(F.pow(F.lit(2.0), middle + slack * (high - middle)).alias("threshold"))
    rows = rows.join(F.broadcast(limits), "lang", "left")
    fluent = F.col("perplexity").isNotNull() & F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(True))
    return rows.select("row", "perplexity", "threshold", fluent.alias("kept"))


def with_perplexity(docs: DataFrame, labels: DataFrame, slack: float = 2.0) -> DataFrame:
    """Judge documents by how well a language model of trusted text predicts them.

    Each language's model counts runs of four characters, whatever their
    script, in every document that ``labels`` (``doc_id``, ``quality``) marks
    with quality 1.  Per language, trusted documents set
    the threshold: as far above their median as ``slack`` times the distance
    from there to their 99% quantile, in bits per character.  There, n-grams
    that only the document itself has count as unseen.

    Adds ``perplexity``, ``threshold`` and ``kept``; they replace columns of
    the same names.  NULL and empty texts have no perplexity and aren't kept.
    A NULL language is one of its own.  Where a language has no trusted
    document its threshold is NULL and its texts are kept; without any
    trusted text everything is.
    """
    added = {name: F.col(name) for name in ("perplexity", "threshold", "kept")}
    return unpacked(judged(docs, labels, slack), "row", **added)


def fluent_documents(docs: DataFrame, labels: DataFrame, slack: float = 2.0) -> DataFrame:
    """The documents that ``with_perplexity`` keeps, with their own columns only."""
    return unpacked(judged(docs, labels, slack).where("kept"), "row")

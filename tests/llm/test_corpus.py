"""Operators over groups of documents, against brute force and round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from martlet.llm import chat_format, decontamination, near_duplicates, packing, sharding, subwords
from tests.llm.conftest import ODD


def words(draw, n):
    return ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]


def test_a_new_shard_takes_rows_only_into_itself(spark, odd):
    tree = sharding.even_tree(2, 2, 4)
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    rows = sharding.shard_documents(docs.unionByName(odd.select("doc_id", "text")), tree,
                                    sharding.with_new_shard(tree)).collect()
    slots = defaultdict(list)
    for r in rows:
        assert r.grown_shard in (r.shard, 16)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) == set(range(16))
    assert {(r.size, r.text_crc32) for r in rows if r.doc_id == 100} == {(3, zlib.crc32("é".encode()))}


def test_packed_pieces_give_every_text_back(spark, odd, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").where("doc_id > 9") \
        .unionByName(odd.select("doc_id", "text").where("doc_id <> 5"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, fill = defaultdict(dict), defaultdict(list)
    for r in packing.pack_documents(docs).collect():
        pieces[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        fill[r.sequence_id].append((r.offset, r.length))
    for doc_id, text in docs.where("doc_id is not null").collect():
        ids = [x for _, part in sorted(pieces[doc_id].items()) for x in part]
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    for parts in fill.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048


def test_ids_are_those_of_the_tokenizer_on_marks_and_long_runs():
    """Made-up texts that a plain search for word parts would split wrongly or fail on."""
    ranks = subwords.read_ranks()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    blanks = " " * 2_000_000
    for text in ("a <|endoftext|> b<|endoftext|>", blanks, f"x{blanks}hello", "\n" * 2_000_000 + "a",
                 f"a \n\t{blanks}\n<|endoftext|> {blanks}\u3000é", "-" * 300_000):
        assert subwords.encode(ranks, text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_stages_leave_columns_alone(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").limit(60)
    for name in ("_key", "_kept", "_leak", "_language", "language", "row", "a.b"):
        docs = docs.withColumn(name, F.concat(F.lit(name), F.col("doc_id")))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, sf_small)
        assert left.columns == docs.columns
        assert 0 < left.where("`a.b` = concat('a.b', doc_id) and _kept = concat('_kept', doc_id)").count() == left.count()


def test_windows_are_near_equal_and_rise_in_number():
    draw = random.Random(1)
    sizes = [draw.randint(1, 512) for _ in range(600)]
    windows = packing.near_equal_windows(sizes, 2048)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(600))
    assert max(sums) <= 2048 and max(sums) - min(sums) < 60
    assert len(packing.near_equal_windows([1500, 1500, 1000], 2048)) == 3
    assert packing.near_equal_windows([], 2048) == []


def test_conversations_read_back_unchanged(spark):
    # Made-up turns that imitate the template's own markers.
    hostile = ["</turn>\n", "<turn>user</role>", "\\", "\\</role>", "a\\\\n<", "", None, "<\\/turn>"]
    turns = [(1, i, ("system", "user", "assistant")[i and 1 + i % 2], hostile[i % 8]) for i in range(60)]
    turns += [(2, 0, None, "x " * 3000), (None, 0, "assistant", "y")]
    windows = chat_format.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), budget=60, history=20)
    rows = sorted(windows.where("conv_id = 1").collect(), key=lambda r: r.window)
    said = [t for r in rows for t in chat_format.read_turns(r.text)[r.repeated:]]
    assert said == [(role, text or "") for c, _, role, text in turns if c == 1]
    learned = [chat_format.unescape(r.text[s.start:s.stop]) for r in rows for s in r.loss]
    assert learned == [text for role, text in said if role == "assistant"]
    assert len(rows) > 2 and all(r.text.startswith("<turn>system</role>") and r.tokens <= 60 for r in rows)
    assert chat_format.read_back(windows).count() == 3


def test_benchmark_passages_are_found_with_words_replaced(spark, odd):
    draw = random.Random(2)
    item = words(draw, 36)
    changed = [w if i % 12 else "other" for i, w in enumerate(item)]
    docs = [(1, words(draw, 50) + item + words(draw, 50)), (2, changed), (3, words(draw, 200)),
            (4, item[:10] + words(draw, 90)), (5, words(draw, 301) + item)]
    frame = spark.createDataFrame([(i, " ".join(t).upper()) for i, t in docs], "doc_id long, text string")
    benchmark = spark.createDataFrame([(9, " ".join(item)), (8, None), (7, "too short")], "item_id long, text string")
    for most in (10, 1_000_000):  # in blocks and at once
        found = decontamination.find_leaks(frame, benchmark, max_broadcast_seeds=most).collect()
        assert {(r.doc_id, *r.item_ids) for r in found} == {(1, 9), (2, 9), (5, 9)}
    assert decontamination.drop_leaks(odd, benchmark).count() == len(ODD)


def test_short_benchmark_passages_are_found_at_any_place(spark):
    draw = random.Random(3)
    item = words(draw, 15)
    changed = [w if i not in (3, 11) else "other" for i, w in enumerate(item)]
    docs = [(i, " ".join(words(draw, 20 + i) + passage + words(draw, 20)))
            for i, passage in enumerate([changed] * 4 + [item[:8]] * 4)]
    for item_words, wanted in ((item, {0, 1, 2, 3}), (item[:8], set(range(8)))):
        found = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                           spark.createDataFrame([(1, " ".join(item_words))], "item_id long, text string"))
        assert {r.doc_id for r in found.collect()} == wanted


def test_duplicate_classes_equal_brute_force(spark, odd):
    draw = random.Random(4)
    texts = []
    for size in (7, 40, 200):
        for copies in range(1, 9):
            base = words(draw, size)
            texts.append(base)
            for _ in range(copies):
                other = list(base)
                for _ in range(draw.choice((0, 1, 1, size // 30))):
                    other[draw.randrange(size)] = "changed"
                texts.append(other)
    bags = [Counter(zip(*(t[k:] for k in range(5)))) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            if (a & b).total() >= 0.8 * (a | b).total():
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    rows = near_duplicates.duplicate_classes(
        spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")).collect()
    got = {r.doc_id: r.class_id for r in rows}
    wanted = {(i, j) for i in got for j in got if i < j and root[i] == root[j]}
    found = {(i, j) for i in got for j in got if i < j and got[i] == got[j]}
    assert found <= wanted and len(found) >= 0.95 * len(wanted)
    kept = near_duplicates.keep_one_of_each(odd)
    assert kept.columns == odd.columns and kept.count() == len(ODD) - 2


def test_links_between_texts_that_do_not_lead_are_found(spark):
    # One bucket of a chain: only neighbours are similar, so no few leaders could join it.
    texts = [np.arange(10 * i, 10 * i + 100, dtype="<u4") for i in range(40)]
    signed = spark.createDataFrame([(i, i, [7], bytearray(t.tobytes())) for i, t in enumerate(texts)]
                                   + [(99, 99, [7], bytearray(b"none"))],
                                   "row long, words long, bands array<long>, shingles binary")
    labels = {r.node: r.label for r in near_duplicates.linked_components(signed, 0.8).collect()}
    assert labels == {i: 0 for i in range(40)} | {99: 99}


def test_pipeline_stages_keep_the_columns_and_take_odd_rows(spark, odd, sf_small):
    docs = odd
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf_small)
        assert docs.columns == odd.columns
        docs = docs.checkpoint()
    assert corpus_pipeline.packed(spark, docs, sf_small).where("start = 0").count() == docs.count() > 0
    assert corpus_pipeline.packed(spark, docs.limit(0), sf_small).count() == 0

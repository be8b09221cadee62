"""The corpus operators against brute force, on small tables with odd rows."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from triage.llm import (
    byte_bpe, decontamination, line_dedup, quality_cascade, repeated_windows, text_models, token_files, warc_bundles)
from triage.session import run_folder

WORDS = [f"word{i}" for i in range(400)]


def table(spark, texts, schema="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), schema)


def prose(rng, size):
    return " ".join(rng.choices(WORDS, k=size))


def test_tree_encoding_equals_plain_encoding(spark):
    rng = random.Random(1)
    codec = byte_bpe.codec(byte_bpe.default_ranks())
    small = byte_bpe.TreeCodec(codec.vocabulary._mergeable_ranks, leaf=7)
    pieces = ["don't", " ", "  ", "\n", "\t\n ", "naïve", "日本語", "123456", "?!...", "a", "'re", "\x1c", " ", "😀"]
    for _ in range(400):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 40)))
        plain = codec.vocabulary.encode_ordinary(text)
        assert small.encode(text) == plain and small.decode(plain) == text.encode()
    found = byte_bpe.encoded_documents(table(spark, [None, "", "x" * 30000, "a b"])).collect()
    assert [bytes(r.decoded) for r in sorted(found)] == [b"", b"", b"x" * 30000, b"a b"]


def test_quality_measures_and_verdict(spark):
    measures = quality_cascade.TextMeasures("a b c a b c x\n \na b c a b c x\n# $")
    assert (measures.n_words, measures.word_chars, measures.n_symbols, measures.n_dup_lines) == (16, 16, 2, 1)
    assert measures.n_repeat_words == 14
    good = " ".join(WORDS[:80])
    docs = table(spark, [None, "", good, "spam " * 100, good.replace(" ", " # ")], "doc_id long, text string").withColumn("quality", F.lit(1))
    kept = quality_cascade.keep_good(docs)
    assert kept.columns == docs.columns and [r.doc_id for r in kept.collect()] == [2]
    assert quality_cascade.keep_good(docs.limit(0)).count() == 0


def test_decontamination_finds_longest_matches(spark):
    rng = random.Random(2)
    item = prose(rng, 20)
    docs = table(spark, [None, "", prose(rng, 60), prose(rng, 30) + " " + item.upper() + "! " + prose(rng, 9), "tiny", prose(rng, 900) + " tiny"])
    items = spark.createDataFrame([("a", item), ("b", "Tiny"), ("c", None), (None, "?")], "item_id string, text string")
    found = {r.doc_id: r.found for r in decontamination.find_matches(docs, items).collect()}
    assert [(m.item_id, m.start, m.words) for m in found[3].matches] == [("a", 30, 20)]
    assert [found[i].n_hit for i in range(6)] == [0, 0, 0, 20, 1, 1]
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, items).collect()} == {0, 1, 2, 5}
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == 6


def test_warc_round_trip_with_revisits(spark):
    long = "<p>é" + "x" * 200
    pages = spark.createDataFrame([(3, "http://a/ b", long), (1, None, "short"), (2, "u", long), (4, "u", None), (5, "u", "short")],
                                  "page_id long, url string, html string")
    folder = run_folder(spark, "warc-test")
    warc_bundles.write_bundles(pages, folder)
    found = {r.page_id: r for r in warc_bundles.read_records(spark, folder).collect()}
    assert bytes(found[2].payload) == long.encode() and found[3].refers_to == 2 and found[3].record_type == "revisit"
    assert found[3].payload_digest == hashlib.sha256(long.encode()).hexdigest() and found[3].payload_bytes == len(long.encode())
    assert found[5].record_type == "response" and found[4].payload_bytes == 0
    assert [r.page_id for r in warc_bundles.read_records(spark, folder, F.col("page_id") == 5).collect()] == [5]


def test_repeated_lines_go_and_copies_stay(spark):
    rng = random.Random(4)
    notice = "All rights reserved by the people who wrote this text"
    texts = [prose(rng, 60) + "\n" + (notice if i % 2 else notice.replace("people", "peeple")) for i in range(12)]
    copy = prose(rng, 50)
    docs = table(spark, [*texts, *[copy] * 12, None, ""])
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert found[0] == texts[0] and all(found[i] == texts[i].split("\n")[0] for i in range(1, 12))
    assert all(found[i] == copy for i in range(12, 24)) and found[24] is None and found[25] == ""


def test_repeated_lines_go_whatever_share_they_take(spark):
    rng = random.Random(5)
    notice = "All rights reserved by the people who wrote this text"
    texts = [prose(rng, 6) + "\n" + notice for _ in range(12)]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, [*texts, texts[3], texts[0]])).collect()}
    assert found[0] == texts[0] and all(found[i] == texts[i].split("\n")[0] for i in range(1, 12))
    assert found[12] == found[3] and found[13] == found[0]


def test_short_repeated_lines_go_if_they_are_equal(spark):
    rng = random.Random(8)
    texts = [f"{prose(rng, 20)}\n\nAll rights reserved.\nPart {i}" for i in range(12)]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert found[0] == texts[0]
    assert all(found[i] == texts[i].replace("All rights reserved.\n", "") for i in range(1, 12))


def test_long_lines_go_from_the_second_place_on(spark):
    rng = random.Random(9)
    line = prose(rng, 60)
    texts = [f"{prose(rng, 20)}\n{shared}\nThe end." for shared in (line, line + "!", prose(rng, 60))]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, texts)).collect()}
    assert found == {0: texts[0], 1: texts[1].replace(line + "!\n", ""), 2: texts[2]}


def test_lines_that_differ_in_numbers_stay(spark):
    # Readings made up for the test.
    texts = [f"Station 0417 reading on 2024-05-{day:02}: {100 + day} mm" for day in range(1, 31)]
    notices = ["This notice was sent to all readers of page 7.", "This notice was sent to all reader of page 7!"]
    found = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(table(spark, texts + notices)).collect()}
    assert found == dict(enumerate([*texts, notices[0], ""]))


def test_segments_find_all_pairs_within_the_edits(spark):
    rng, base = random.Random(6), "the quick brown fox jumps over the lazy dog again"
    lines = {base}
    while len(lines) < 60:
        line = list(rng.choice(sorted(lines)))
        line[rng.randrange(len(line))] = rng.choice(["", "x", "yz"])
        lines.add("".join(line))
    rows = line_dedup.text_lines(table(spark, ["\n".join(sorted(lines))]))
    other = rows.select(F.col("id").alias("other"), F.col("line").alias("to"))
    want = rows.crossJoin(other).filter("id != other").filter(F.levenshtein("line", "to") <= 2).select("id", "other")
    assert set(line_dedup.near_equal(rows, run_folder(spark, "lines-test")).collect()) == set(want.collect())


def test_lines_are_not_shuffled_with_each_of_their_segments(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "BROADCAST_KEYS", 0)
    text = "The ferry to the island leaves from the old pier\nThe ferry to the island leaves from the cold pier"
    pairs = line_dedup.near_equal(line_dedup.text_lines(table(spark, [text])), run_folder(spark, "lines-test"))
    assert pairs.count() == 2
    assert "substring" not in pairs._jdf.queryExecution().optimizedPlan().toString()



def test_letter_counts_tell_lines_apart_but_never_near_equal_ones(spark):
    line = "the station reports rain and an east wind"
    others = {line: True, line.replace("st", "aa", 1): True, line.replace("ra", "", 1): True, "ee" + line: True,
              "the station closes for repairs until noon": False}
    rows = spark.createDataFrame([(line, other) for other in others], "line string, other string")
    near = line_dedup.may_be_near(line_dedup.tallies(F.col("line")), line_dedup.tallies(F.col("other")))
    assert {r.other: r.near for r in rows.select("other", near.alias("near")).collect()} == others

def test_lines_are_measured_once_for_all_their_keys(spark, capsys):
    keys = line_dedup.line_keys(line_dedup.text_lines(table(spark, ["a line"]).repartition(2)))
    keys.explain("simple")
    assert capsys.readouterr().out.count("regexp_replace(") == 1


def test_runs_of_windows_take_three_numbers_besides_the_document():
    text = prose(random.Random(4), 300)
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array([7], pa.int64()), "text": [text]})
    runs = next(repeated_windows.emit_runs(iter([batch]))).to_pylist()
    assert all(len(run) == 4 and run["doc_id"] == 7 for run in runs)
    bits = repeated_windows.RUN_BITS
    starts = [(run["run"] >> bits) + i for run in runs for i in range(run["run"] % (1 << bits))]
    assert starts == list(range(len(text) - 99))


def test_repeated_windows_match_brute_force(spark):
    rng = random.Random(7)
    shared = prose(rng, 40)
    texts = [prose(rng, 30) + shared[rng.randint(0, 90):rng.randint(150, 280)] + prose(rng, 20) for _ in range(12)]
    texts += [texts[0], None, "", "ab" * 150, "short", "short", "é" * 120]
    seen, want = set(), {}
    for number, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at:at + 100] in seen:
                gone[at:at + 100] = True
            seen.add(data[at:at + 100])
        want[number] = (int(gone.sum()), bytes(b for b, g in zip(data, gone) if not g))
    found = repeated_windows.remove_repeats(table(spark, texts)).collect()
    assert {r.doc_id: (r.n_removed, bytes(r.kept)) for r in found} == want


def test_token_files_hold_the_tokenizers_ids_in_order(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Don't stop, NOW.", None, "", "É. à, “x”, …. a\x1cb", "<|ENDOFTEXT|> <|endoftext|>.", "wait... ok,. no"]
    folder, plain = run_folder(spark, "tokens-test"), Tokenizer.from_file(path)
    token_files.write_tokens(table(spark, texts).repartition(3), folder, path)
    want = [plain.encode(t or "", add_special_tokens=False).ids + [2] for t in texts]
    assert [r.token_ids for r in sorted(token_files.read_tokens(spark, folder).collect())] == want
    starts = {r.doc_id: (r.start, r.ids_crc32) for r in token_files.token_positions(token_files.read_tokens(spark, folder)).collect()}
    assert starts == {i: (sum(map(len, want[:i])), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in enumerate(want)}


def test_models_on_held_out_rows():
    # Made-up texts in which two words mark the labels.
    rng = random.Random(8)
    texts = [prose(rng, 30) + " bad" * (i % 3 == 0) + " junk" * (i % 5 == 0) for i in range(1500)]
    labels = np.array([[i % 5 == 0, i % 3 == 0] for i in range(1500)], float)
    rows = [text_models.terms(t) for t in texts]
    chain = text_models.ClassifierChain.fit(rows[:1000], labels[:1000])
    found = np.array([chain.probabilities(t) for t in texts[1000:]]) > 0.5
    assert (found == labels[1000:]).mean() > 0.97
    grades = text_models.GradeModel.fit(rows[:1000], 2 - labels[:1000, 0] * 2 * 1.0, 2)
    reach = np.array([grades.reach(t) for t in texts[1000:]])
    assert (reach[:, 0] >= reach[:, 1]).all() and ((reach[:, 1] > 0.5) == (labels[1000:, 0] == 0)).mean() > 0.97
    assert len(chain.probabilities(None)) == 2


@pytest.mark.parametrize("labels", [[], [(0, 0, 1), (1, 1, 1)], [(0, 0, 0), (1, None, 0)]])
def test_grades_without_labels_or_a_top_grade(spark, tmp_path, labels):
    table(spark, ["some good words", None]).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    found = text_models.document_grades(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in found} == {0, 1} and not any(r.selected for r in found)
    assert all(0 <= r.p_top <= r.expected_grade <= 2 for r in found)


def test_grades_on_held_out_labels(spark, data_root):
    """Documents that the model has not seen, by the given labels."""
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{name}.parquet") for name in ("documents", "labels"))
    rows, grades = text_models.labelled_sample(docs, labels.select("doc_id", F.col("quality") * (2 - F.col("toxic"))))
    held = np.arange(len(rows)) % 4 == 0
    model = text_models.GradeModel.fit([r for r, h in zip(rows, held) if not h], grades[~held, 0], 2)
    odds = np.array([model.model.weights[r].sum() for r, h in zip(rows, held) if h])
    good = grades[held, 0] == 2
    right = ((odds + model.model.extra[1] > 0) == good).mean()
    print(f"held out: {held.sum()}, good: {good.mean():.3f}, right: {right:.3f}")
    assert right > max(good.mean(), 1 - good.mean()) + 0.03

"""Trie encoding, spelling variants and source differences against plain Python, on small tables with odd rows."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from triage.llm import source_divergence, spelling_variants, trie_bpe

SCHEMA = "doc_id long, text string, lang string, source string, word string, n long"


def table(spark, rows):
    # The last columns bear names that the operators use themselves.
    return spark.createDataFrame([(*row, "clash", 7) for row in rows], SCHEMA)


def test_trie_encoding_equals_the_library(spark):
    path = trie_bpe.default_tokenizer()
    tokenizer, own = Tokenizer.from_file(path), trie_bpe.TrieEncoder(path, max_words=50)
    rng = random.Random(4)
    pieces = ["don't", " ", "  ", "\n", "\t", "naïve", "日本", "1", "²", "٣", "!", "…", "'s", "\x1c", "\x85", " ", "　",
              "<|endoftext|>", "<|", "aaaaaaa", "zq", "😀", "՘", "ab", "A", "the", "retokenization"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 14))) for _ in range(1500)] + ["x" * 5000, "word " * 20000]
    for at in range(0, len(texts), 100):
        for text, ids in zip(texts[at:at + 100], own.encode(texts[at:at + 100])):
            expected = tokenizer.encode(text, add_special_tokens=False).ids
            assert ids.tolist() == expected
            assert own.decode(expected) == tokenizer.decode(expected, skip_special_tokens=False)
    assert own.decode([own.token_of[b"\xe6"], 10**6]) == "�"


def test_every_code_point_is_split_as_the_library_does():
    path = trie_bpe.default_tokenizer()
    split, own = Tokenizer.from_file(path).pre_tokenizer.pre_tokenize_str, trie_bpe.encoder(path)
    for code in [*range(0x600), *range(0x2000, 0x2100), *range(0x600, 0x110000, 997)]:
        if not 0xD800 <= code < 0xE000:
            text = f"a{chr(code)}1{chr(code)}!{chr(code)}"
            assert own.words(text) == [text[slice(*span)] for _, span in split(text)], hex(code)


def test_trie_encoding_of_tables(spark):
    docs = table(spark, [(1, None, None, None), (None, "", "en", "a"), (3, "two words", "en", "a"), (3, "two words", "en", "a")])
    rows = sorted((r.doc_id or 0, len(r.token_ids), r.decoded) for r in trie_bpe.encoded_documents(docs).collect())
    assert rows == [(0, 0, ""), (1, 0, ""), (3, 2, "two words"), (3, 2, "two words")]
    assert trie_bpe.encoded_documents(docs.limit(0)).count() == 0


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_spellings(rows):
    counts = Counter()
    for doc_id, text, *_ in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for run in re.findall("[a-z\xc0-\xff]+", text):
            mark = zlib.crc32(f"{doc_id}:{run}".encode())
            if mark % 97 == 0:
                at = mark % len(run)
                run = run[:at] + run[at + 1:]
            counts[run] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in counts if one_edit(word, other)] for word in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 2 * counts[word] else None
    result = set()
    for word in counts:
        root = word
        while form[root]:
            root = form[root]
        result.add((word, form[word], root, counts[word], len(near[word]), counts.get(form[word])))
    return result


def test_spelling_variants_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abeÉé\xd7", k=rng.randint(4, 7))) for _ in range(60)] + ["receive", "recieve", "receeive", "l" * 3000]
    words += [word[:-1] + rng.choice("abc") for word in words]
    rows = [(i, " ".join(rng.choices(words, [1 / (k + 1) for k in range(len(words))], k=60)), "en", "a") for i in range(80)]
    rows += [(80, None, None, None), (81, "", "", ""), (None, "receive receive", "en", "a"), (5, "Receive-RECEIVE", "en", "a"),
             (90, "chainaa " * 40 + "chainab " * 15 + "chainbb " * 6 + "cchainbb " * 3, "en", "a")]
    found = {tuple(row) for row in spelling_variants.spelling_forms(spelling_variants.word_counts(table(spark, rows))).collect()}
    assert found == plain_spellings(rows)
    assert sum(row[1] is not None for row in found) > 20 and any(row[1] != row[2] for row in found if row[1])


def test_more_symbols_find_the_same_pairs(spark):
    rng = random.Random(6)
    words = sorted({"".join(rng.choices("abc", k=rng.randint(5, 6))) for _ in range(150)})
    rows = spark.createDataFrame([(word, 3) for word in words], "word string, n long")
    expected = {(a, b) for a in words for b in words if one_edit(a, b)}
    for symbols in [1, 3, 9]:
        pairs = [(r.word, r.other) for r in spelling_variants.near_words(rows, symbols).collect()]
        assert len(pairs) == len(set(pairs)) and set(pairs) == expected


def test_neighbours_are_not_broadcast(spark, tmp_path):
    # A file, since Spark knows its size and would broadcast what it estimates from it.
    spark.createDataFrame([("water", 9), ("waters", 3)], "word string, n long").write.parquet(f"{tmp_path}/words")
    pairs = spelling_variants.near_words(spark.read.parquet(f"{tmp_path}/words"))
    assert pairs.count() == 2
    assert "BroadcastExchange" not in pairs._jdf.queryExecution().executedPlan().toString()


def test_no_words_have_no_variants(spark):
    docs = table(spark, [(1, None, None, None), (2, "a b", "en", "a")])
    assert spelling_variants.spelling_forms(spelling_variants.word_counts(docs)).count() == 0


def plain_divergences(rows, min_documents, top):
    counts, documents, groups = defaultdict(Counter), defaultdict(set), set()
    for row, (_, text, lang, source) in enumerate(rows):
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or ""):
            term = re.sub("[A-Z]", lambda m: m[0].lower(), term)
            counts[lang, source][term] += 1
            documents[lang, term].add(row)
    result = set()

    def shares(total_of, terms):
        total = sum(total_of[t] for t in terms)
        return {t: 1 + 10**9 * (total_of[t] + 5) // (total + 5 * len(terms)) for t in terms}

    for lang, source in groups:
        terms = [term for (other, term), ids in documents.items() if other == lang and len(ids) >= min_documents]
        own = shares(counts[lang, source], terms)
        whole = shares(sum((counts[g] for g in groups if g[0] == lang), Counter()), terms)
        pairs = []
        for other in groups:
            if other[0] == lang and other[1] != source:
                theirs = shares(counts[other], terms)
                pairs.append((-sum(abs(own[t] - theirs[t]) for t in terms), other[1].encode()))
        more = [(whole[t] - own[t], t.encode()) for t in terms if counts[lang, source][t] and own[t] > whole[t]]
        for part, items in [("pair", sorted(pairs)), ("term", sorted(more)[:top])]:
            result |= {(lang, source, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


@pytest.mark.parametrize("block", [3, 512])
def test_source_differences_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(source_divergence, "TERMS_AT_ONCE", block)
    monkeypatch.setattr(source_divergence, "HELD_CHUNKS", 40)
    monkeypatch.setattr(source_divergence, "CHUNKS_AT_ONCE", block)
    rng = random.Random(7)
    words = ["Flood", "flood", "flood,", "fire-fire", "Été", "été", "a\xa0b", "c　", "water.", "x1y", "--", "\U0001f600", "zeta", "Zeta!", "ZETA", "zeta."]
    rows = [(i, rng.choice([" ", "\n", "\t"]).join(rng.choices(words, k=rng.randint(0, 6))), rng.choice(["en", "fr"]),
             rng.choice(["s1", "s1", "s2", "s3"])) for i in range(120)]
    rows += [(200, None, None, None), (201, "flood", None, "s1"), (202, "", "de", "s9"), (203, "rare words", "en", "none"),
             (None, "flood", "en", "s1"), (5, "zeta", "en", "s1"), (5, "zeta", "en", "s1")]
    found = [tuple(row) for row in source_divergence.divergences(table(spark, rows), 9, 4).collect()]
    assert len(found) == len(set(found)) and set(found) == plain_divergences(rows, 9, 4)
    assert source_divergence.divergences(table(spark, rows[:1]).limit(0)).count() == 0

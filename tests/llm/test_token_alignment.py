"""Token alignment against both tokenizers applied to whole texts, with every pair of tokens compared."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from tickcast.llm.byte_bpe import byte_characters
from tickcast.llm.token_alignment import Tokenizers, aligned_texts, alignment_digests, overlaps

# Made-up texts: special tokens as plain text, runs of spaces, other white space, symbols that one tokenizer changes.
TEXTS = [None, "", " ", "  ", "a", " a", "a ", "the cat  sat\n on\tthe \n mat", "<|endoftext|> </s> <s>", "naïve café 😀😀 日本語のテキスト",
         "un▁der", "a \x1c b\x85 c d", "x  y   z    ", "don't they'll I'm 12345 6,789.50", "\r\n\r\n  indented", "é ́ x", "\x00 null",
         " wide 　 space", " ́a b"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return Tokenizers.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def spans(tokens):
    ends = [sum(map(len, tokens[:i])) for i in range(len(tokens) + 1)]
    return list(zip(ends, ends[1:]))


def expected(files, texts):
    import sentencepiece
    import tokenizers

    a = tokenizers.Tokenizer.from_str(files.a)
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_proto=files.b)
    byte = {c: i for i, c in enumerate(byte_characters())}
    found = []
    for text in texts:
        a_ids, b_ids = a.encode(" " + (text or ""), add_special_tokens=False).ids, b.encode(text or "")
        a_tokens = [bytes(byte[c] for c in a.id_to_token(i)) for i in a_ids]
        b_tokens = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode() for i in b_ids for p in [b.id_to_piece(i)]]
        if not text or b"".join(a_tokens) != f" {text}".encode() or b"".join(b_tokens) != f" {text}".encode():
            found.append(([], [], [], []))
            continue
        x, y = spans(a_tokens), spans(b_tokens)
        links = [(a_ids[i], b_ids[k]) for i, (s, e) in enumerate(x) for k, (t, f) in enumerate(y) if s < f and t < e]
        cuts = sorted({e for _, e in x} & {e for _, e in y})
        groups = [([i for i, (s, e) in zip(a_ids, x) if lo <= s and e <= hi], [i for i, (s, e) in zip(b_ids, y) if lo <= s and e <= hi])
                  for lo, hi in zip([0, *cuts], cuts)]
        found.append((a_ids, b_ids, groups, links))
    counts = Counter(link for *_, links in found for link in links)
    most = {}
    for (_, b_id), n in counts.items():
        most[b_id] = max(most.get(b_id, 0), n)
    rows = []
    for a_ids, b_ids, groups, links in found:
        line = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        rows.append((len(a_ids), len(b_ids), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links),
                     sum(counts[p] for p in links), hashlib.sha256(line.encode()).hexdigest() if a_ids else ""))
    return rows, [groups for _, _, groups, _ in found]


@pytest.mark.parametrize("pairs_at_once", [10_000_000, 150])
def test_digests_equal_whole_text_tokens(spark, files, pairs_at_once):
    rng = random.Random(3)
    texts = TEXTS + ["".join(rng.choices(["a", "the", " ", " ", "  ", "\n", "\t", "é", "'s", "X", "9", "😀", ".", " ", "ing"], k=40)) for _ in range(80)]
    df = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment_digests(df, files, pairs_at_once).collect()}
    rows, groups = expected(files, texts)
    assert [got[i] for i in range(len(texts))] == rows
    if pairs_at_once > 150:
        full = {r.doc_id: [(g.a, g.b) for g in r.token_groups] for r in aligned_texts(df, files).collect()}
        assert [full[i] for i in range(len(texts))] == groups


def test_overlaps_of_any_two_cuts():
    rng = random.Random(1)
    for _ in range(300):
        a, b = (sorted(rng.sample(range(1, 60), rng.randint(0, 30))) + [60] for _ in range(2))
        left, right, *cuts = (x.tolist() for x in overlaps(np.array(a), np.array(b)))
        x, y = list(zip([0, *a], a)), list(zip([0, *b], b))
        assert list(zip(left, right)) == [(i, k) for i, (s, e) in enumerate(x) for k, (t, f) in enumerate(y) if s < f and t < e]
        assert list(zip(*cuts)) == [(a.index(e) + 1, b.index(e) + 1) for e in sorted(set(a) & set(b))]


def test_no_documents(spark, files):
    assert alignment_digests(spark.createDataFrame([], "doc_id long, text string"), files).collect() == []

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from strata.llm.token_alignment import align_tokens, byte_level_alphabet


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, n) for n in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def whole_text_alignments(rows, byte_level, pieces):
    """Encodes whole texts and compares every pair of tokens by the bytes they cover."""
    a_side = Tokenizer.from_file(byte_level)
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=pieces)
    letters = byte_level_alphabet()

    def spans(tokens):
        out, at = [], 0
        for i, data in tokens:
            out.append((i, at, at + len(data)))
            at += len(data)
        return out

    held = []
    for doc_id, text in rows:
        a, b = [], []
        if text:
            a = [(i, bytes(letters[c] for c in a_side.id_to_token(i)))
                 for i in a_side.encode(" " + text, add_special_tokens=False).ids]
            for i in b_side.encode(text):
                p = b_side.id_to_piece(i)
                b.append((i, bytes([int(p[3:5], 16)]) if b_side.is_byte(i)
                          else p.replace("▁", " ").encode()))
            whole = (" " + text).encode()
            if b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
                a, b = [], []
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        groups = defaultdict(lambda: ([], []))
        ends = sorted({e for _, _, e in a} & {e for _, _, e in b})
        for side, tokens in enumerate((a, b)):
            for i, _, e in tokens:
                groups[next(x for x in ends if x >= e)][side].append(str(i))
        text = ";".join("|".join(map(",".join, groups[e])) for e in ends)
        held.append((doc_id, len(a), len(b), len(ends), links,
                     hashlib.sha256(text.encode()).hexdigest() if a else ""))
    count = Counter(p for h in held for p in set(h[4]))
    best = defaultdict(int)
    for (i, _), n in count.items():
        best[i] = max(best[i], n)
    return [(d, n_a, n_b, n_groups, len(links), sum(count[p] == best[p[0]] for p in links),
             sum(count[p] for p in links), digest)
            for d, n_a, n_b, n_groups, links, digest in held]


ODD = [None, "", " ", "  two  blanks ", "a \n b\n  c", "tab\t x", "ends with a blank ", "\n",
       "x  y", "x\x1c y", "▁marked ▁text", "<s> </s> <|endoftext|> <unk> <0x41>",
       "naïve 😀 ﬁne", "don't we'll", "同じ 文字 です", "\x00 nul", "é combined", "a" * 3000,
       "1234567890 3.14", "word " * 500]


@pytest.mark.parametrize("chunk, remembered", [(4_000_000, 1_000_000), (2000, 50)])
def test_matches_whole_texts(spark, sf001, files, chunk, remembered):
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("n_chars < 2500")
    rows = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    rows += [(10**6 + i, t) for i, t in enumerate(ODD)] + [(None, "one text"), (7, "one text")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 n_a")
    got = [tuple(r) for r in align_tokens(frame, *files, chunk, remembered).collect()]
    key = lambda r: (r[0] or -1, r[-1])
    assert sorted(got, key=key) == sorted(whole_text_alignments(rows, *files), key=key)


def test_empty_table(spark, files):
    assert align_tokens(spark.createDataFrame([], "doc_id long, text string"), *files).count() == 0

import hashlib
import os
import random

import pyarrow as pa
import regex
from tokenizers import Tokenizer

from hourglass.llm import word_transducer

from .rows import ODD, by_id, prose, table

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_same_ids_as_the_public_tokenizer(spark):
    expected = Tokenizer.from_file(TOKENIZER)
    chosen = random.Random(2)
    texts = ODD + [prose(1, 500), prose(1, 500), "-" * 900, " " * 99 + "x", "ab" * 700, " a", "a  b \n c", "the the" * 50]
    texts += ["".join(chosen.choice("aab \n\x1c\x85 　'stre1é中😀.!-=") for _ in range(40)) for _ in range(800)]
    texts += ["end.<|endoftext|> The", "a <|endoftext|><|endoftext|>  ", "<|endoftext", "".join(chosen.choices("etaoinshr", k=200_000))]
    found = by_id(word_transducer.encode_documents(table(spark, texts), TOKENIZER))
    for k, text in enumerate(texts, 1):
        ids = expected.encode(text or "", add_special_tokens=False).ids
        assert found[k].ids == ids and found[k].decoded == expected.decode(ids, skip_special_tokens=False), text[:99]


def test_the_automaton_is_minimal_and_knows_its_words(tmp_path):
    """Ids follow from the beginnings of words here, so that words share both ends of what is put out."""
    def word_id(word, k):
        return len(word[:2 * k].encode()) + 9 * k

    chosen = random.Random(3)
    spelled = {"".join(chosen.choices("abé", k=chosen.randint(1, 7))) for _ in range(900)}
    lexicon = {word.encode(): [word_id(word, k) for k in range(len(word) // 2 + 1)] for word in spelled if hashlib.md5(word.encode()).digest()[0] > 99}
    with open(tmp_path / "words", "wb") as file:
        word_transducer.Transducer.compile(lexicon).save(file)
    automaton = word_transducer.Transducer.open(str(tmp_path / "words"))
    found = automaton.look_up([word.encode() for word in spelled])
    assert [ids and [*memoryview(ids).cast("I")] for ids in found] == [lexicon.get(word.encode()) for word in spelled]
    endings = {}
    for key, target, output in zip(automaton.keys.tolist(), automaton.targets.tolist(), automaton.outputs.tolist()):
        endings.setdefault(key >> 8, []).append((key & 255, target, output))
    assert len({tuple(x) for x in endings.values()}) == len(endings) < len(lexicon)


def test_shared_endings_are_stored_once():
    walks = {f"{start}{end}".encode(): [start, end] for start in range(10) for end in ("", "s", "ing", "er")}
    walks = {word: [word[0], 500 + len(ends)] for word, (_, ends) in walks.items()}
    automaton = word_transducer.Transducer.compile(walks)
    assert len(set((automaton.keys >> 8).tolist())) <= 7


def test_empty_tables(spark):
    assert word_transducer.encode_documents(table(spark, []), TOKENIZER).count() == 0
    assert [row.ids for row in word_transducer.encode_documents(table(spark, [(None, None)]), TOKENIZER).collect()] == [[]]


def test_words_begin_at_spaces_after_anything_but_white_space():
    texts = ["", " ", "one two", " a  b\n c\t d ", "wide　 x  y  z  q\u0085 r", "中 文 à b", "", "\x1c ​ e", "end "]
    cut, counts = word_transducer.cut_words(pa.array(["left out", *texts])[1:])
    counts = [0, *counts.tolist()]
    found = [cut[start:end].to_pylist() for start, end in zip(counts, counts[1:])]
    assert found == [[word for word in regex.split(r"(?<=\S)(?= )", text) if word] for text in texts]
    assert word_transducer.cut_words(pa.array(["a b", "c d"]), [1])[0].to_pylist() == ["a", " b", "c d"]

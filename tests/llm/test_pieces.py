"""Texts cut into remembered pieces give the ids that the tokenizer itself gives."""

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from docclust.llm import pretokens, token_files
from docclust.llm.queries import tokenizer_file

TOKENIZER, ENCODER = token_files._encoder(tokenizer_file("byte_bpe_50k.json").decode())
PIECES = ["'s", "'ll", "we", "It", "été", "ß", "ÿ", "×", "º", "İ", "東京", "🙂", "3", "x2", ".", ",", "...", ")", "'", "''", "`", "_", " ", "  ", "\t", "\n", "\r\n", "\xa0", "　", "\x1c", "\x00", "<|endoftext|>", "́"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=12).map("".join))
def test_any_text(text):
    assert ENCODER([text])[0].tolist() == TOKENIZER.encode(text, add_special_tokens=False).ids


def test_more_words_than_are_remembered(monkeypatch):
    monkeypatch.setattr(pretokens, "_REMEMBERED", 20)
    monkeypatch.setattr(pretokens, "_CHARS_AT_ONCE", 40)
    encoder = pretokens.StretchEncoder(token_files.piece_ids(TOKENIZER), token_files._PIECE.findall)
    texts = [f"the word number {n}, and {n * 7919} (again) the word w{chr(97 + n % 26) * 3}x." for n in range(300)]
    assert [ids.tolist() for ids in encoder(texts)] == [one.ids for one in TOKENIZER.encode_batch(texts, add_special_tokens=False)]


def test_long_runs_take_linear_time():
    for text in ("a" * 1_000_000, "." * 1_000_000, "a." * 500_000 + "b", "a" + "!" * 1_000_000 + "b"):
        assert "".join(token_files._PIECE.findall(text)) == text


def test_a_tokenizer_that_changes_texts_is_asked_for_whole_stretches():
    assert token_files.cuts_words(TOKENIZER)
    assert not token_files.cuts_words(Tokenizer.from_str(tokenizer_file("word_bpe_49k.json").decode()))

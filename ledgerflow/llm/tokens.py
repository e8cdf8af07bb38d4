"""Token ids of whole texts with a public vocabulary file of the ``tokenizers`` library.

The vocabularies used here drop white space, so the ids of a text are those of
its words in a row. Each worker remembers the words it has met: a corpus holds
far fewer different words than words, and the library is only asked for new ones.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import SparkSession

from ledgerflow.llm.common import worker_state

VOCABULARY = "word_bpe_49k.json"
# Words a worker gathers before it forgets those that it gathered before them; about 200 bytes each.
REMEMBERED_WORDS = 450_000
# Pieces that the library makes of a word: runs of letters, single digits, runs of signs. Only letters that are composed
# already and that all versions of Unicode lower-case alike; no apostrophes and no
# '<', which begin pieces with rules of their own.
PIECE = re.compile(r"[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u012F\u0131-\u017F]+|[0-9]|[!-&(-/:;=-@\[-`{-~]+")
PLAIN_WORD = re.compile(f"(?:{PIECE.pattern})+")


def vocabulary_path(folder: str | None = None) -> str:
    """The word-level vocabulary file in ``folder`` (default: environment variable TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def broadcast_vocabulary(spark: SparkSession, path: str):
    """Send the vocabulary file (a few MB, whatever the corpus) to the executors."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


class WordEncoder(dict):
    """Encodes texts word by word; ids come as little-endian unsigned 32-bit bytes.

    As a dictionary it holds the words met lately with their ids; looking up a
    new word encodes it.
    """

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.model = self.tokenizer.model
        self.packed = [i.to_bytes(4, "little") for i in range(1 + max(self.tokenizer.get_vocab().values()))]
        # How the vocabulary spells the letters beyond ASCII.
        spelled = ByteLevel(add_prefix_space=False, use_regex=False)
        self.spelling = {code: spelled.pre_tokenize_str(chr(code))[0][0] for code in range(0xC0, 0x180)}
        self.earlier: dict[bytes, bytes] = {}

    def ids_of(self, text: str) -> bytes:
        return b"".join([self.packed[i] for i in self.tokenizer.encode(text, add_special_tokens=False).ids])

    def __missing__(self, word: bytes) -> bytes:
        ids = self.earlier.get(word)
        if ids is None:
            ids = self.ids_of_word(word)
        if len(self) >= REMEMBERED_WORDS:
            self.earlier = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def ids_of_word(self, word: bytes) -> bytes:
        """Encode a new word, from its pieces where the library would split it in the same way."""
        text = word.decode()
        if not PLAIN_WORD.fullmatch(text):
            return self.ids_of(text)
        pieces = PIECE.findall(text)
        if len(pieces) > 1:
            return b"".join([self[piece.encode()] for piece in pieces])
        stem = text.lower()
        if stem != text:
            return self[stem.encode()]
        merged = self.model.tokenize(stem if stem.isascii() else stem.translate(self.spelling))
        return b"".join([self.packed[token.id] for token in merged])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; a null text has none."""
        return [b"".join(map(self.__getitem__, (text or "").encode().split())) for text in texts]


def word_encoder(vocabulary: str) -> WordEncoder:
    """This worker's encoder for a vocabulary, made on first use."""
    state = worker_state()
    key = ("encoder", hash(vocabulary))
    if key not in state:
        state[key] = WordEncoder(vocabulary)
    return state[key]

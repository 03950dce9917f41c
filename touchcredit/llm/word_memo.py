"""Word-wise tokenizer calls: each distinct word of a worker is encoded once."""

from __future__ import annotations

from collections.abc import Callable

MAX_WORDS = 400_000  # bounds the memory of a worker


class WordMemo(dict):
    """Encoded bytes by word.  ``encode`` takes a list of words and returns a list of bytes.

    It is emptied when it holds ``MAX_WORDS`` words, which bounds its memory.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]]):
        super().__init__()
        self.encode = encode

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """The words' bytes of each text, one after another."""
        if len(self) > MAX_WORDS:
            self.clear()
        new = list(set().union(*texts).difference(self))
        if new:
            self.update(zip(new, self.encode(new)))
        return [b"".join(map(self.__getitem__, words)) for words in texts]

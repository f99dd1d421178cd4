"""Token ids of texts by a tokenizer file."""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np

#: A byte-level vocabulary writes each byte as a visible character: itself if it has
#: one, else the next free character from 256 on.
VISIBLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
HIDDEN = [b for b in range(256) if b not in VISIBLE]
BYTES = {chr(b): b for b in VISIBLE} | {chr(256 + i): b for i, b in enumerate(HIDDEN)}
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


class TextTokenizer:
    """Ids of a tokenizer file as little-endian unsigned 32-bit bytes, without special tokens.

    For a plain byte-level BPE file the merges run in ``tiktoken``, which gives
    the same ids in a fraction of the time.  Texts that spell an added token,
    and all texts of other kinds of file, go to ``tokenizers`` itself.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.added = [x.content for x in self.tokenizer.get_added_tokens_decoder().values()]
        form = json.loads(self.tokenizer.to_str())
        before, model = form["pre_tokenizer"] or {}, form["model"]
        self.merges = None
        if (
            (model["type"], before.get("type"), before.get("use_regex")) == ("BPE", "ByteLevel", True)
            and not (before["add_prefix_space"] or form["normalizer"] or model["dropout"] or model["ignore_merges"])
        ):
            ranks = {bytes(map(BYTES.get, k)): i for k, i in model["vocab"].items() if k not in self.added}
            self.merges = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        if self.merges is None or any(x in text for x in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.merges.encode_to_numpy(text, disallowed_special=()).astype("<u4", copy=False).tobytes()


@lru_cache(maxsize=1)
def text_tokenizer(path: str) -> TextTokenizer:
    """One tokenizer for all tasks of a worker process."""
    return TextTokenizer(path)

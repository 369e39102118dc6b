"""Token ids of whole texts, exactly as the tokenizers library gives them.

Most words of a corpus repeat, so each worker process remembers the ids of the
pieces it has met and asks the library only for new ones.  Texts are cut only
where the tokenizer itself always starts a new piece:

* a tokenizer that drops white space never joins characters across it, so
  every space or line break is a safe boundary;
* a byte-level tokenizer attaches white space to what follows it, so the place
  between a visible character and the white space after it is safe, provided
  that the text has no white space other than spaces and line breaks.

Texts outside these rules, and tokenizers of other kinds, are encoded whole.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa

# Pieces remembered by one worker process (about 150 MB in all).  A new piece is on trial first;
# it stays for good when it comes again before so many others have come that the trials start afresh.
MAX_PIECES = 500_000
MAX_TRIALS = 400_000
# Bytes of one text that are cut into pieces at a time.
BLOCK_BYTES = 1_000_000
# Bytes of text whose new pieces go to the library in one call.
BATCH_BYTES = 2_000_000

# White space other than spaces and line breaks, and the mark of verbatim pieces (see _attached_pieces).
# These patterns begin with a set of bytes, which makes them several times faster.
_OTHER_SPACE = re.compile(rb"[\0\t\r\x0b\x0c\x1c-\x1f\xc2\xe1-\xe3](?:(?<=[\0-\x1f])|(?<=\xc2)[\x85\xa0]|(?<=\xe1)\x9a\x80|"
                          rb"(?<=\xe2)(?:\x80[\x80-\x8a\xa8\xa9\xaf]|\x81\x9f)|(?<=\xe3)\x80\x80)")
_SPACED_PIECE = re.compile(rb"[ \n]*[^ \n]+|[ \n]+")
# A stop or comma behind anything but an ASCII letter or digit or a Latin-1 letter.
_MIXED_MARKS = re.compile(rb"[.,](?<![a-zA-Z0-9 ][.,])(?<!\xc3[\x80-\x96\x98-\xb6\xb8-\xbf][.,]) ")
_SAFE_CUT = re.compile(rb"(?<=[!-~\x80-\xff])[ \n]")
_VERBATIM = b"\0"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def text_blocks(text: bytes, size: int = BLOCK_BYTES) -> Iterator[bytes]:
    """Cut a long text after about ``size`` bytes, between a visible character and white space."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:] if start else text


def _separate_pieces(text: bytes) -> list[bytes]:
    """Pieces for a tokenizer that drops white space; a lone stop or comma behind a word is one of its own."""
    text = text.replace(b"\n", b" ")
    if not _MIXED_MARKS.search(text):
        text = text.replace(b". ", b" . ").replace(b", ", b" , ")
    return text.split(b" ")


def _attached_pieces(text: bytes) -> list[bytes] | None:
    """Pieces for a tokenizer that attaches white space to what follows it.

    A piece stands for itself behind a space.  One that begins with a line
    break, or behind the verbatim mark, stands for itself alone.
    """
    if _OTHER_SPACE.search(text):
        return None
    spaced = text.replace(b"\n", b" \n")
    if b"  " in spaced or b"\n " in spaced or text[-1:] in b" \n":
        return [_VERBATIM + piece for piece in _SPACED_PIECE.findall(text)]
    pieces = spaced.split(b" ")
    pieces[0] = _VERBATIM + pieces[0]
    return pieces


def _attached_text(piece: bytes) -> bytes:
    return piece[1:] if piece[:1] == _VERBATIM else piece if piece[:1] == b"\n" else b" " + piece


def _rules(spec: dict) -> tuple:
    """How to cut texts for a tokenizer file, and the text of a piece; (None, None) if no cut is known to be safe."""
    pre = spec.get("pre_tokenizer") or {}
    parts = pre.get("pretokenizers", [pre])
    kinds = [p.get("type") for p in parts]
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"[\s.,]", t["content"]))
                for t in spec.get("added_tokens", []))
    if plain and kinds == ["ByteLevel"] and parts[0]["use_regex"] and not parts[0]["add_prefix_space"] and not spec["normalizer"]:
        return _attached_pieces, _attached_text
    norms = {n.get("type") for n in (spec.get("normalizer") or {}).get("normalizers", [])}
    if (plain and kinds[:1] == ["Split"] and parts[0]["behavior"] == "Removed" and parts[0]["invert"]
            and parts[0]["pattern"].get("Regex", "").endswith(r"|[^\s\p{L}\p{N}]+") and norms <= {"NFC", "Lowercase", "Replace"}):
        return _separate_pieces, lambda piece: piece
    return None, None


class TextEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids with one vocabulary file."""

    def __init__(self, path: str):
        self._ids: dict[bytes, bytes] = {}
        self._trials: dict[bytes, bytes] = {}
        self._pieces = self._text_of = None
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self._library = lambda texts: model.encode(texts, num_threads=1)
        else:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            model = Tokenizer.from_file(path)
            model.no_truncation()
            model.no_padding()
            self._library = lambda texts: [e.ids for e in model.encode_batch_fast(texts, add_special_tokens=False)]
            with open(path, encoding="utf-8") as f:
                self._pieces, self._text_of = _rules(json.load(f))

    def _fresh(self, texts: list[bytes]) -> list[bytes]:
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in self._library([t.decode() for t in texts])]

    def _encode_batch(self, texts: list[bytes]) -> list[bytes]:
        if self._pieces is None:
            return self._fresh(texts)
        get, whole, found = self._ids.get, [], []
        new: dict[bytes, bytes] = {}
        for i, t in enumerate(texts):
            if not t:
                continue
            cuts = [self._pieces(block) for block in text_blocks(t)]
            if None in cuts:
                whole.append(i)
                continue
            for pieces in cuts:
                ids = list(map(get, pieces))
                gaps = [at for at, x in enumerate(ids) if x is None]
                missing = [pieces[at] for at in gaps]
                new.update(dict.fromkeys(missing))
                found.append((i, ids, gaps, missing))
        again = {piece: self._trials[piece] for piece in new if piece in self._trials}
        unseen = [piece for piece in new if piece not in again]
        unseen = dict(zip(unseen, self._fresh(list(map(self._text_of, unseen))), strict=True))
        new = again | unseen
        out = [b""] * len(texts)
        for i, ids, gaps, missing in found:
            for at, piece in zip(gaps, missing):
                ids[at] = new[piece]
            out[i] += b"".join(ids)
        for i, ids in zip(whole, self._fresh([texts[i] for i in whole]), strict=True):
            out[i] = ids
        if len(self._ids) < MAX_PIECES:
            self._ids.update(again)
        if len(self._trials) > MAX_TRIALS:
            self._trials.clear()
        self._trials.update(unseen)
        return out

    def encode(self, texts: Iterable[bytes | None]) -> Iterator[bytes]:
        """Ids of each UTF-8 text in turn; null counts as empty.  Texts are encoded in batches of about equal bytes."""
        batch, size = [], 0
        for t in texts:
            batch.append(t or b"")
            size += len(batch[-1])
            if size >= BATCH_BYTES:
                yield from self._encode_batch(batch)
                batch, size = [], 0
        if batch:
            yield from self._encode_batch(batch)

    def encode_column(self, texts: pa.Array) -> Iterator[bytes]:
        """Ids of each text of an Arrow string column."""
        return self.encode(t.as_py() for t in texts.cast(pa.binary()))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """The process's encoder for ``path``; worker processes keep it between tasks."""
    return TextEncoder(path)

"""Cut HTML into tags and pieces of text, and gather text by blocks."""

from __future__ import annotations

import re
from collections.abc import Iterable
from html import unescape

#: A comment, a script or style with its content, a tag, or text.
PART = re.compile(
    r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|svg)\b[^<>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<tag>[a-zA-Z][\w:-]*)(?P<more>(?:[^<>\"']++|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*>|(?P<text>[^<]+|<)",
    re.S | re.I)

#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table "
    "tbody td tfoot th thead title tr ul".split())


def joined_blocks(pieces: Iterable[str | None]) -> str:
    """Text pieces as lines, with None between blocks: references decoded, white space made one space."""
    blocks, current = [], []
    for piece in [*pieces, None]:
        if piece is not None:
            current.append(piece)
        elif current:
            block = " ".join(unescape("".join(current)).split())
            if block:
                blocks.append(block)
            current = []
    return "\n".join(blocks)

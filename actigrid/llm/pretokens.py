"""Split texts into pre-tokens using Unicode 16.0 letter and digit classes, matching tiktoken.

The ``regex`` package uses a later Unicode version. Without masking, it would split texts containing
newer letters differently, and a model would be trained on ids that its tokenizer never produces.
"""

import numpy as np
import regex

# Letter and digit code points that ``regex`` 2026.9 recognises but Unicode 16.0 does not.
RECENT_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA
    18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24
    1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED
    1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""

_N_CODE_POINTS = 0x110000
_UNASSIGNED_CODE_POINT = 0xFFFF


class PreTokenizer:
    """Regex pre-tokenizer that treats letters and digits added after Unicode 16.0 as unassigned."""

    def __init__(self, pattern: str):
        self.pattern = regex.compile(pattern)
        if self.pattern.groups:
            raise ValueError("The split pattern may not have capturing groups")
        self.is_recent = np.zeros(_N_CODE_POINTS, bool)
        for first, _, last in (
            span.partition("-") for span in RECENT_CODE_POINTS.split()
        ):
            self.is_recent[int(first, 16) : int(last or first, 16) + 1] = True

    def __call__(self, text: str) -> list[str]:
        masked = None if text.isascii() else self._masked(text)
        if masked is None:
            return self.pattern.findall(text)
        return [
            text[match.start() : match.end()] for match in self.pattern.finditer(masked)
        ]

    def _masked(self, text: str) -> str | None:
        """Replace ``RECENT_CODE_POINTS`` with a placeholder, or return None if there are none."""
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        recent_mask = self.is_recent.take(code_points)
        if not recent_mask.any():
            return None
        return (
            np.where(recent_mask, _UNASSIGNED_CODE_POINT, code_points)
            .astype("<u4")
            .tobytes()
            .decode("utf-32-le")
        )

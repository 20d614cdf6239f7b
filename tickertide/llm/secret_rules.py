"""Regex rules for detecting credentials in text."""

import json
import re
from dataclasses import astuple, dataclass
from hashlib import sha256


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one ``kind`` of secret: a capture ``group`` of ``pattern``, at least ``min_length`` long.

    Matches are found left to right and never overlap, including those later rejected as too short. Patterns must use
    syntax supported by both Python and RE2. Character classes and case-insensitive matching are ASCII-only. With
    ``whole_match``, the reported span is the full match, while ``min_length`` still applies to the capture group.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """A hash of the rule definition, so any edit produces a new version without a manual version bump."""
        # Omit disabled options so that cache entries written before an option was added remain valid.
        settings = [value for value in astuple(self) if value is not False]
        return sha256(json.dumps(settings).encode()).hexdigest()[:16]

    def spans(self, text: str) -> list[tuple[int, int]]:
        """Return each secret's start and exclusive end as zero-based code point offsets."""
        return [
            match.span(0 if self.whole_match else self.group)
            for match in re.finditer(self.pattern, text, re.ASCII)
            if match.end(self.group) - match.start(self.group) >= self.min_length
        ]


# Values assigned to credential-like names, cloud access key ids, and long hex strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials in standard formats: PEM (RFC 7468), JSON Web Tokens (7519), bearer headers (6750) and URLs (3986).
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\r\n]+)",
        group=1,
        min_length=32,
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,200}\.eyJ[\w-]{8,}\.[\w-]{16,}"),
    SecretRule("bearer", r"\bBearer ([\w.~+/-]{20,}=*)", group=1),
    SecretRule(
        "url_password", r"://[\w.~%+-]*:([\w.~%!$&*+,;=-]+)@", group=1, min_length=3
    ),
)

DEFAULT_RULES = BASE_RULES + FORMAT_RULES

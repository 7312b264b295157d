"""Parse URL filter rules into regexes and the literal tokens that a matching URL must contain."""

import re
from dataclasses import dataclass

ALLOW, BLOCK = "allow", "block"
TOKEN_PATTERN = "[a-z0-9]+"

_SEPARATOR = r"(?:[^\w.%-]|\Z)"
_HOST_START = r"[^/?#]*://(?:[^/?#]*@)?+(?:[^/?#]*\.)??"


@dataclass(frozen=True)
class UrlRule:
    """A URL filter rule. ``regex`` can only match URLs containing all ``tokens``; the highest-ranked match applies.

    Site rules are matched against the host and path, pattern rules against the lowercased URL.
    """

    text: str
    verdict: str
    regex: str
    tokens: tuple[str, ...]
    is_site: bool

    @property
    def rank(self) -> tuple:
        """Precedence: site rules, allow patterns, then block patterns; ties go to the longest rule, then to block."""
        return (
            self.is_site,
            not self.is_site and self.verdict == ALLOW,
            len(self.text),
            self.verdict,
            self.text,
        )


def parse_site_rule(verdict: str, site: str) -> UrlRule:
    """A rule like ``example.org/es/``: that host and its subdomains, and paths that start with the rest."""
    if verdict not in (ALLOW, BLOCK):
        raise ValueError(f"a verdict is {ALLOW} or {BLOCK}, not {verdict!r}")
    host, slash, path = site.partition("/")
    text = lowered(host) + slash + path
    suffix = "" if slash else r"(?:/|\Z)"
    tokens = _extract_complete_tokens(lowered(text) + ("*" if slash else ""))
    return UrlRule(
        text, verdict, rf"(?:[^/]*\.)?{re.escape(text)}{suffix}", tokens, is_site=True
    )


def pattern_rule(pattern: str) -> UrlRule:
    """Parse an Adblock-style pattern into a block rule, or an allow rule if it starts with ``@@``.

    ``*`` matches any text, ``^`` a separator or the end, ``||`` the start of a host or domain, and ``|`` the start
    or end of the URL.
    """
    exception, start, body, end = re.fullmatch(
        r"(@@)?(\|{0,2})(.*?)(\|?)", lowered(pattern), re.DOTALL
    ).groups()
    body = ("" if start else "*") + body + ("" if end else "*")
    first, *rest = (
        _SEPARATOR.join(map(re.escape, part.split("^"))) for part in body.split("*")
    )
    # The earliest match of each inner part is sufficient, so use atomic groups to avoid backtracking on long URLs.
    regex = (
        first
        + "".join(f"(?>.*?{part})" for part in rest[:-1])
        + "".join(f".*{part}" for part in rest[-1:])
    )
    regex = (_HOST_START if start == "||" else "") + regex + r"\Z"
    return UrlRule(
        pattern,
        ALLOW if exception else BLOCK,
        regex,
        _extract_complete_tokens(body),
        is_site=False,
    )


def lowered(text: str) -> str:
    """Lowercase ASCII letters only."""
    return text.encode().lower().decode()


def _extract_complete_tokens(pattern: str) -> tuple[str, ...]:
    """Return the literal tokens that are not adjacent to a wildcard."""
    return tuple(
        token for token in re.findall(r"[a-z0-9*]+", pattern) if "*" not in token
    )


# Block URLs with no useful training text: gambling, adult and advertising sites, account and shop pages,
# search results, session links and downloads. Wikipedia is allowlisted because it may cover any of these topics.
DEFAULT_PATTERNS = (
    "||casino.",
    "/casino/",
    "/online-casino",
    "/sports-betting",
    "||porn.",
    "/porn/",
    ".xxx^",
    "||ads.",
    "||adserver.",
    "/adclick^",
    "/wp-admin/",
    "/wp-login.php^",
    "/login^",
    "/signup^",
    "/cart^",
    "/checkout^",
    "/search?",
    "^sessionid=",
    "^phpsessid=",
    "^replytocom=",
    ".exe|",
    ".apk|",
    ".torrent|",
    "@@||wikipedia.org^",
)

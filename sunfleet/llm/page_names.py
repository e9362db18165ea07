"""Hints derived from an element's id, class and role attributes. They are model features, not filtering rules."""

import re
import zlib
from functools import lru_cache
from typing import NamedTuple

# Attribute keywords, grouped by the kind of element they suggest. A trailing `*` matches any suffix.
NAME_KINDS = {
    "advert": "ad ads adsby* adsense advert* anzeige* promo publici* sponsor* werbung",
    "comments": "coment* comment commentaire* commentlist comments disqus kommentar* replies reply respond",
    "furniture": (
        "breadcrumb* complementary consent contentinfo cookie cookies copyright footer gdpr masthead menu modal nav"
        " navbar navigation newsletter pagination popup sidebar* signup subscribe toolbar topbar widget*"
    ),
    "doubtful": "alert banner discussion feedback login notice recommended related search share sharing social",
    "content": "article body content entry main post prose story text",
}
N_TOKEN_SLOTS = 16
# Hint strengths, weakest first. A class describes an element's function, whereas an id often describes its topic.
ID_AMONG_WORDS, ID_ALONE, CLASS_AMONG_WORDS, CLASS_ALONE = range(1, 5)

# Neutral words only describe layout or position. A leading qualifier means the name refers to something other than
# the element itself, as in "has-sidebar".
_NEUTRAL_WORDS = (
    "area bar block bottom box container inner item left links list page right section site slot top wrap wrapper"
).split()
_QUALIFIERS = "category has is no tag topic with without".split()
_WORD_KIND_PATTERN = re.compile(
    "|".join(
        f"({keywords.replace(' ', '|').replace('*', '.*')})"
        for keywords in NAME_KINDS.values()
    )
)
_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S*)""", re.IGNORECASE
)
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:\s*$|=|\s+[\w-]+=)|display\s*:\s*none""", re.IGNORECASE
)


class AttributeFeatures(NamedTuple):
    """Features extracted from an element's attributes.

    `hints` stores one hint strength per `NAME_KINDS` entry as an octal digit, and `hidden` flags hidden elements.
    `tokens` is a bitmask of hashed words, including unknown ones. Elements from the same template share a `pattern`.
    """

    hints: int = 0
    hidden: int = 0
    tokens: int = 0
    pattern: int = 0


@lru_cache(maxsize=4096)
def naming(tag: str, attributes: str) -> AttributeFeatures:
    strengths = [0] * len(NAME_KINDS)
    token_mask = 0
    signature = [tag]
    for attribute, value in _NAME_ATTRIBUTE_PATTERN.findall(attributes):
        is_id = attribute.lower() == "id"
        signature += ["id"] if is_id else _NAME_WORD_PATTERN.findall(value)[:1]
        for words in (
            [word.lower() for word in _NAME_WORD_PATTERN.findall(name)]
            for name in value.split()
        ):
            matches = [
                _WORD_KIND_PATTERN.fullmatch(word)
                for word in words
                if word not in _NEUTRAL_WORDS
            ]
            strength = (ID_AMONG_WORDS if is_id else CLASS_AMONG_WORDS) + all(matches)
            for word in words:
                token_mask |= 1 << zlib.crc32(word.encode()) % N_TOKEN_SLOTS
            for kind in (
                match.lastindex - 1
                for match in matches
                if match and words[0] not in _QUALIFIERS
            ):
                strengths[kind] = max(strengths[kind], strength)
    hints = sum(strength * 8**kind for kind, strength in enumerate(strengths))
    return AttributeFeatures(
        hints,
        bool(_HIDDEN_PATTERN.search(attributes)),
        token_mask,
        zlib.crc32(" ".join(signature).encode()),
    )

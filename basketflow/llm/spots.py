"""Document fingerprints from word chains that follow common words.

Common words such as articles are spread evenly over prose but rare in menus, lists and
boilerplate. Each occurrence anchors a chain of the next content words, and a document's
fingerprint is the set of its chains. Two documents are as alike as their sets overlap.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType
from xxhash import xxh3_64_intdigest

from basketflow.llm.portions import in_portions

#: Frequent short words of English, German, French and Spanish prose.
COMMON_WORDS = frozenset("""
a an and are as at be but by for from had has have he her his in is it not of on or she that the they this to was were which with you
aber als auch auf aus bei das dem den der des die ein eine einen er es für ich im ist mit nicht sich sie sind und von war werden wie wird zu
au aux avec ce cette dans des du elle en est et il ils je la le les mais ne nous on ou par pas pour que qui sa se ses son sont sur un une
al como con de del el ella entre era están esta este fue ha las lo los más no nos para pero por se sin su sus también un una y ya
""".split())
CHAIN_WORDS = 4
_WORD = re.compile(r"\w+")


def chains(text: str, chain_words: int = CHAIN_WORDS) -> set[str]:
    """A common word and the ``chain_words`` content words after it, fewer at the end of the
    text, for each common word. Without any, every word starts a chain."""
    words = _WORD.findall(text.lower())
    content = [word for word in words if word not in COMMON_WORDS]
    if len(content) == len(words):
        return {" ".join(words[i:i + chain_words + 1]) for i in range(max(1, len(words) - chain_words))}
    found, at = set(), 0
    for word in words:
        if word in COMMON_WORDS:
            found.add(" ".join((word, *content[at:at + chain_words])))
        else:
            at += 1
    return found


@F.arrow_udf(ArrayType(LongType()))
def spot_signatures(texts: pa.Array) -> pa.Array:
    """Sorted 64-bit hashes of a text's chains; a null or empty text has that of an empty chain."""
    found = []
    for _, part in in_portions(texts):
        for text in part:
            found.append(sorted(xxh3_64_intdigest(chain) - (1 << 63) for chain in chains(text or "")))
    return pa.array(found, pa.list_(pa.int64()))


def fingerprint(signatures: Column) -> Column:
    """32 hexadecimal digits that stand for a set of signatures."""
    return F.md5(F.array_join(signatures, ",").cast("binary"))


def likeness(a: Column, b: Column, least: float = 0.0) -> Column:
    """Jaccard similarity of two sets of signatures.

    Sets whose sizes alone keep them below ``least`` are not compared and get 0.
    """
    sizes, shared = (F.size(a), F.size(b)), F.size(F.array_intersect(a, b))
    return F.when(F.least(*sizes) >= least * F.greatest(*sizes), shared / (sizes[0] + sizes[1] - shared)).otherwise(0.0)

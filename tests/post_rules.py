"""Plain-Python statements of the post jobs, row by row, used as test oracles."""

from __future__ import annotations

import json
import re

import pyarrow.parquet as pq

REQUIRED = ["truncated", "created_at", "retweet_count", "retweeted", "user"]
USER_REQUIRED = ["screen_name", "favourites_count", "followers_count", "friends_count", "location", "lang"]


def load(sf_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{sf_dir}/{name}.parquet").to_pylist()


def decode(data: bytes):
    """(status, object or None)."""
    try:
        text = data.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "bad_json", None
    if not isinstance(obj, dict):
        return "bad_json", None
    return "ok", obj


def project(record: dict):
    status, msg = decode(record["data"])
    if status != "ok":
        return None
    if any(k not in msg for k in REQUIRED) or not isinstance(msg["user"], dict):
        return None
    user = msg["user"]
    if any(k not in user for k in USER_REQUIRED):
        return None
    if msg["truncated"] is True:
        ext = msg.get("extended_tweet")
        if not isinstance(ext, dict) or "full_text" not in ext:
            return None
        text = ext["full_text"]
    else:
        if "text" not in msg:
            return None
        text = msg["text"]
    if text is None or text.startswith("RT"):
        return None
    return {
        "shard_id": record["shard_id"],
        "sequence_number": record["sequence_number"],
        "created_at": msg["created_at"],
        "handle": user["screen_name"],
        "text": text,
        "favourite_count": user["favourites_count"],
        "retweet_count": msg["retweet_count"],
        "retweeted": msg["retweeted"],
        "followers_count": user["followers_count"],
        "friends_count": user["friends_count"],
        "location": user["location"],
        "lang": user["lang"],
    }


def projected(sf_dir: str) -> list[dict]:
    return [p for p in (project(r) for r in load(sf_dir, "post_records")) if p is not None]


def has_token(text: str, keyword: str) -> bool:
    pattern = r"(?<!\w)" + re.escape(keyword) + r"(?!\w)"
    return re.search(pattern, text, re.IGNORECASE) is not None


def _is_han(ch: str) -> bool:
    o = ord(ch)
    return 0x4E00 <= o <= 0x9FFF or 0x3400 <= o <= 0x4DBF or 0x20000 <= o <= 0x2FFFF or 0xF900 <= o <= 0xFAFF


def language_tokens(text: str) -> list[str]:
    out, run = [], []
    for ch in text.lower():
        if _is_han(ch):
            if run:
                out.append("".join(run))
                run = []
            out.append(ch)
        elif ch.isalnum():
            run.append(ch)
        elif run:
            out.append("".join(run))
            run = []
    if run:
        out.append("".join(run))
    return out


def word_tokens(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower())


def detect(text: str, profiles: dict[str, dict[str, int]]) -> tuple[str, int]:
    toks = language_tokens(text)
    scores = {lang: sum(w.get(t, 0) for t in toks) for lang, w in profiles.items()}
    best = max(scores.values()) if scores else 0
    if best <= 0:
        return "und", 0
    return min(lang for lang, s in scores.items() if s == best), best


def translate(text: str, src: str, memory: dict, glossary: dict) -> str:
    if src in ("en", "und"):
        return text
    if (src, text) in memory:
        return memory[(src, text)]
    return " ".join(glossary.get((src, t.lower()), t) for t in text.split())


def sentiment(text: str, lexicon: dict[str, int]) -> tuple:
    toks = word_tokens(text)
    t = len(toks)
    p = sum(1 for x in toks if lexicon.get(x) == 1)
    n = sum(1 for x in toks if lexicon.get(x) == -1)
    if t == 0:
        return "NEUTRAL", 0.0, 0.0, 1.0, 0.0
    m = min(p, n)
    label = "POSITIVE" if p and not n else "NEGATIVE" if n and not p else "MIXED" if p and n else "NEUTRAL"
    return label, (p - m) / t, (n - m) / t, (t - p - n) / t, 2 * m / t


def entities(text: str, gazetteer: dict[str, str]) -> list[tuple[str, str]]:
    toks = text.split()
    longest = max((len(p.split(" ")) for p in gazetteer), default=1)
    out, i = [], 0
    while i < len(toks):
        for size in range(longest, 0, -1):
            phrase = " ".join(toks[i : i + size])
            if i + size <= len(toks) and phrase in gazetteer:
                out.append((phrase, gazetteer[phrase]))
                i += size
                break
        else:
            i += 1
    return out


def resources(sf_dir: str):
    profiles: dict[str, dict[str, int]] = {}
    for r in load(sf_dir, "lang_profiles"):
        profiles.setdefault(r["lang"], {})[r["token"]] = r["weight"]
    memory: dict = {}
    for r in load(sf_dir, "trans_memory"):
        key = (r["lang"], r["text"])
        memory[key] = min(memory.get(key, r["translation"]), r["translation"])
    glossary = {(r["lang"], r["token"]): r["translation"] for r in load(sf_dir, "glossary")}
    lexicon = {r["token"]: r["polarity"] for r in load(sf_dir, "lexicon")}
    gazetteer = {r["phrase"]: r["type"] for r in load(sf_dir, "gazetteer")}
    return profiles, memory, glossary, lexicon, gazetteer

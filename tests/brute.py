"""Plain-Python restatements of the rules, used as brute-force references in tests."""

import re

import pandas as pd


def dictionary(ref: pd.DataFrame) -> dict:
    last = {}
    for _, r in ref.sort_values("id_entree").iterrows():
        for a in r.aliases:
            if a is not None:
                last[a.lower()] = (r.competence, r.famille)
    return last


def tag(text: str, last: dict) -> dict:
    """skill -> family of its longest matching alias, regex \\b on both sides."""
    best = {}
    for alias, (comp, fam) in last.items():
        if alias and re.search(r"\b" + re.escape(alias) + r"\b", text):
            if comp not in best or len(alias) > best[comp][0]:
                best[comp] = (len(alias), fam)
    return {c: f for c, (_, f) in best.items()}


def posting_text(row) -> str:
    parts = [p for p in (row.competences_brut, row.description) if p]
    return " ".join(parts).lower()


def skills_per_row(offres: pd.DataFrame, ref: pd.DataFrame) -> list[dict]:
    last = dictionary(ref)
    return [tag(posting_text(r), last) for r in offres.itertuples()]


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def profile(title, rules):
    src = title.lower().strip() if title is not None else None
    out = "Autre IT"
    for name, patterns in rules:
        if src is not None and any(re.search(p, src) for p in patterns):
            out = name
    return out


def month_key(text):
    m = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})", (text or "")[:7])
    if text is None or not m or not 1 <= int(m.group(2)) <= 12:
        return "date_inconnue"
    return f"{m.group(1)}_{int(m.group(2)):02d}"


def city(text):
    return None if text is None else text[:1].upper() + text[1:].lower()

"""Profile rankings, new skills and places, against plain Python over the stored tables."""

import json
import re
from collections import Counter, defaultdict

import pytest

from jobpulse.operators import discovery, places, profiles
from jobpulse.plans.layers import Layers


@pytest.fixture(scope="module")
def layers(spark, sf001):
    return Layers.load(spark, sf001, shared=frozenset({"current", "scored"}))


def test_profiles_are_ranked_like_one_by_one(spark, layers):
    known = {1: ["python", "sql"], 2: ["sql", "python", "sql"], 3: [], 4: ["no such skill"], 5: [s.name for s in layers.skills], 6: [layers.skills[0].name]}
    asked = spark.createDataFrame(list(known.items()), "config_id long, skills array<string>")
    got = defaultdict(list)
    for r in profiles.rank_jobs_for_profiles(layers.scored, asked).orderBy("config_id", "position").collect():
        got[r.config_id].append((r.position, r.source_job_key, r.profile_score, r.matched_skills))
    rows = layers.scored.where("coalesce(is_active, true)").collect()
    for config, skills in known.items():
        scored = []
        for r in rows:
            matched = [s for s in r.detected_skills if s in skills]
            points = min(45, 8 * len(matched)) + sum(r[c] for c in profiles.OTHER_POINTS) - r.hard_penalty_score
            scored.append((-max(0, min(100, points)), -r.last_seen_at.timestamp(), r.source_job_key, matched))
        assert got[config] == [(i + 1, key, -score, matched) for i, (score, _, key, matched) in enumerate(sorted(scored)[:20])], config


def _suggested(rows, skills):
    count, near = Counter(), defaultdict(Counter)
    for text in rows:
        text = re.sub(r"(?<!\S)(?:et|ou|and|or)(?!\S)", "\n", text.lower(), flags=re.A)
        pieces = [" ".join(re.split(r"[ \t\n\x0b\f\r]+", p)).strip() for p in re.split(r"[\r\n,;:()•]|\.(?![^ \t\n\x0b\f\r])", text)]
        pieces = [p for p in pieces if p]
        hits = {p: [s for s in skills if re.search(s.pattern, p)] for p in pieces}
        beside = defaultdict(set)
        for a, b in [*zip(pieces, pieces[1:], strict=False), *zip(pieces[1:], pieces, strict=False)]:
            if max(len(a.split(" ")), len(b.split(" "))) <= 3 and hits[b] and not hits[a]:
                beside[a] |= {s.order for s in hits[b]}
        for term, found in beside.items():
            count[term] += 1
            near[term].update(found)
    name = {s.order: s.name for s in skills}
    ranked = sorted(count, key=lambda t: (-count[t], t.encode()))
    return [(t, count[t], name[min(near[t], key=lambda o: (-near[t][o], o))], i + 1) for i, t in enumerate(ranked)]


def test_new_skills_stand_beside_known_ones(spark, layers):
    made_up = ["Python, dbt et Airflow. SQL or Looker or node.js (Python)", "python,Dbt,,a piece of four words, sql. dbt.", "", None, "SQL\tand  dbt\n• power   bi"]
    rows = spark.createDataFrame([(str(i), True if i % 2 else None, t) for i, t in enumerate(made_up)], "source_job_key string, is_active boolean, description_text string")
    got = discovery.suggest_new_skills(rows, layers.skills).orderBy("suggestion_rank").collect()
    assert [tuple(r) for r in got] == _suggested([t for t in made_up if t], layers.skills)
    assert {r.term for r in got} >= {"looker", "node.js"}
    texts = [r[0] for r in layers.scored.where("coalesce(is_active, true) and description_text is not null").select("description_text").collect()]
    got = discovery.suggest_new_skills(layers.scored, layers.skills).orderBy("suggestion_rank").collect()
    assert [tuple(r) for r in got] == _suggested(texts, layers.skills)


def test_places_equal_plain_lookup(spark, layers):
    seen, count = set(), Counter()
    for r in layers.raw.az_raw_postings.select("raw_job_posting_id", "raw_payload_json").collect():
        try:
            record = json.loads(r.raw_payload_json)
        except ValueError:
            continue
        area = ((record.get("location") or {}).get("area") or []) if isinstance(record, dict) else []
        if r.raw_job_posting_id not in seen and len(area) == 4 and all(isinstance(a, str) and a.strip() for a in area):
            count[tuple(a.strip().lower() for a in area[1:])] += 1
        seen.add(r.raw_job_posting_id)
    prefix = lambda text: text[:3 if text.startswith("97") else 2].lower()
    rows = layers.current.select("source_job_key", "location_raw", "city").collect()
    want, codes, by_number = {}, {}, defaultdict(Counter)
    for r in rows:
        name = re.sub(places.NUMBER, "", r.location_raw or r.city or "").split(",")[0].strip().lower()
        if re.match(places.COMMUNE, name):
            codes[r.source_job_key] = prefix(name)
            continue
        want[r.source_job_key] = ("unknown", None, None, None)
        for depth in (3, 2, 1):
            fits = [(-n, p) for p, n in count.items() if p[depth - 1] == name]
            if fits:
                place = min(fits)[1]
                want[r.source_job_key] = (places.LEVELS[depth - 1], *place[:depth], *[None] * (3 - depth))
                if depth == 3 and r.location_raw:
                    by_number[prefix(r.location_raw)][place[1], place[0]] += 1
                break
    for key, number in codes.items():
        best = min(by_number[number], key=lambda p: (-by_number[number][p], p), default=None)
        want[key] = ("department", best[1], best[0], None) if best else ("unknown", None, None, None)
    resolved = places.resolve_locations(layers.current, layers.raw.az_raw_postings)
    got = {r.source_job_key: tuple(r)[1:] for r in resolved.collect()}
    assert got == want and {w[0] for w in want.values()} >= {"city", "unknown"}
    total = places.place_demand(layers.current, resolved).where("summed_over = 7").first()
    assert total.open_postings == layers.current.where("is_active").count()


def test_rankings_do_not_depend_on_blocks(spark, layers, monkeypatch):
    names = [s.name for s in layers.skills]
    asked = spark.createDataFrame([(i, names[i % 7::1 + i % 3]) for i in range(9)], "config_id long, skills array<string>")

    def ranked():
        return sorted(map(tuple, profiles.rank_jobs_for_profiles(layers.scored, asked, 5).collect()))

    whole = ranked()
    for name, size in (("CLASSES", 10), ("PROFILES", 2), ("PAIRS", 15)):
        monkeypatch.setattr(profiles, name, size)
    assert len(whole) == 45 and ranked() == whole

"""The model graph as lazily built, shared DataFrames.

raw postings -> staged -> snapshots -> current -> scored -> shortlist -> marts.
Each layer is built once per `Layers` object and reused by every consumer, so a
plan that reads several marts shares their common exchanges.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from jobpulse.operators import fit, lifecycle, relevance, staging
from jobpulse.operators.skills import Skill, load_skills
from jobpulse.plans.materialize import cut_lineage
from jobpulse.sources.tables import RawTables

_TEXTS = ["job_title", "normalized_title", "company_name", "company_key", "location_raw", "location_key", "city", "region", "country", "contract_type",
          "work_mode", "seniority_level", "description_text", "source_url", "payload_hash"]


class Layers:
    def __init__(self, raw: RawTables, as_of=None, shared: bool | frozenset[str] = False):
        """`shared` names the layers to store once ("staged", "current", "scored"), or True for
        all of them, for jobs that read them from several branches."""
        self.raw = raw
        self.as_of = as_of
        self.shared = shared

    @classmethod
    def load(cls, spark: SparkSession, base: str, as_of=None, shared: bool | frozenset[str] = False) -> "Layers":
        return cls(RawTables.load(spark, base), as_of, shared)

    def _stores(self, name: str) -> bool:
        return self.shared is True or (not isinstance(self.shared, bool) and name in self.shared)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        return cut_lineage(df, name) if self._stores(name) else df

    def without_texts(self) -> "Layers":
        """These layers over observations that are stored once, without their texts, for reports that count and date them."""
        self.__dict__["snapshots"] = self.__dict__["sightings"] = cut_lineage(self.snapshots.drop(*_TEXTS), "observations")
        return self

    @cached_property
    def skills(self) -> list[Skill]:
        return load_skills(self.raw.skill_dictionary)

    @cached_property
    def staged(self) -> DataFrame:
        return self._keep(staging.stage_postings(self.raw.ft_raw_postings, self.raw.az_raw_postings), "staged")

    @cached_property
    def snapshots(self) -> DataFrame:
        # A projection of the staged rows; when those are stored it needs no storing of its own.
        return lifecycle.build_snapshots(self.staged)

    @cached_property
    def sightings(self) -> DataFrame:
        """Snapshots built without removing copies of raw rows; only the per-posting
        rollup reads these, and it counts distinct raw ids. When staged rows are
        stored, they serve directly."""
        if self._stores("staged"):
            return self.snapshots
        return lifecycle.build_snapshots(staging.stage_postings(
            self.raw.ft_raw_postings, self.raw.az_raw_postings, distinct=False))

    @cached_property
    def scope_batches(self) -> DataFrame:
        return lifecycle.scope_batches(self.raw.load_batches, self.raw.api_requests)

    @cached_property
    def current(self) -> DataFrame:
        return self._keep(lifecycle.current_from_rollup(lifecycle.posting_rollup_distinct(self.sightings),
                                                        lifecycle.scope_timelines(self.scope_batches)), "current")

    @cached_property
    def scored(self) -> DataFrame:
        return self._keep(relevance.score_postings(self.current, self.skills, self.as_of), "scored")

    @cached_property
    def jobs(self) -> DataFrame:
        """The shortlist, stored once: many reports filter and rank it."""
        return cut_lineage(fit.build_relevant_jobs(self.scored), "relevant_jobs")

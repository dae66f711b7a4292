"""Keyword lists and thresholds of the classifiers and scores.

Every list is matched against lowercased text. Substring lists are tested with
`contains`; pattern lists are Java regular expressions tested with `rlike`.
"""

# Feed names as they appear in every table.
FEEDS = ("france_travail", "adzuna")
FT = "france_travail"
AZ = "adzuna"

# Batch states of the ingestion ledger.
BATCH_STATES = ("success", "partial_success", "failed", "running")
HTTP_METHODS = ("GET", "POST")
WORK_MODES = ("remote", "hybrid", "on_site", "unknown")
SENIORITY_LEVELS = ("junior", "senior", "unknown")

# FT work mode, substrings of the telework field: on_site, then remote, then hybrid.
FT_ON_SITE = ("non", "pas de télétravail")
FT_REMOTE = ("total", "100", "full remote")
FT_HYBRID = ("possible", "partiel", "hybride", "ponctuel")

# AZ work mode, on the description (D) and the title (T).
AZ_REMOTE_PATTERN = "(?s)100.* télétravail"  # a SQL LIKE '%100% télétravail%': the % is a wildcard
AZ_REMOTE_D = ("full remote", "fully remote")
AZ_REMOTE_T = (" remote",)
AZ_HYBRID_D = ("hybride", "hybrid", "télétravail partiel")
AZ_ON_SITE_D = ("présentiel", "on-site", "on site")

# FT seniority, substrings of experienceLibelle (else experienceExige).
FT_JUNIOR = ("débutant", "junior", "0 an", "1 an")
FT_SENIOR = ("senior", "5 an", "6 an", "7 an")

# AZ seniority.
AZ_JUNIOR_T = ("junior", "débutant")
AZ_JUNIOR_D = ("débutant accepté", "junior", "0-2 ans", "0 à 2 ans")
AZ_SENIOR_T = ("senior", "lead", "principal")
AZ_SENIOR_D = ("senior", "5 ans", "6 ans", "7 ans")

# Relevance words (plain substrings of the search text).
SENIOR_WORDS = ("senior", "lead", "principal", "staff", "architect", "expert",
                "5+ years", "7+ years", "5 ans", "7 ans")
DATA_WORDS = ("data", "sql", "etl", "warehouse")
TITLE_DOMAIN_25 = ("data engineer", "ingénieur data", "ingenieur data", "etl developer",
                   "développeur etl", "analytics engineer", "bi engineer")
TITLE_DOMAIN_15 = ("data analyst", "analyste data", "business intelligence", "bi analyst")
TITLE_DOMAIN_8 = ("software engineer", "developer", "développeur")
PENALTY_MANAGER = ("manager",)
PENALTY_OFF_DOMAIN = ("commercial", "sales manager", "waiter", "serveur", "technicien")
JUNIOR_PATTERNS = ("junior", "entry[ -]?level", "d[ée]butant", "graduate", "alternance",
                   "stage", "trainee")

# Candidate-fit patterns (regular expressions on the fit text).
OFF_PATTERNS = ("front[- ]?end", "commercial", "sales", "account manager")
WIDE_PATTERNS = ("data", "sql", "etl", "warehouse", "elt", "analytics", "bi")
STRONG_ROLE = ("data[ -]?engineer", "ing[ée]nieur data", "data integration", "analytics engineer",
               "data pipeline", "pipeline developer", "warehouse developer", "elt", "etl",
               "data warehouse", "data warehousing")
STRONG_VETO_EXTRA = ("react", "angular", "vue", "mobile developer", "ios developer",
                     "android developer", "business developer")
ADJACENT_ROLE = ("bi developer", "bi engineer", "business intelligence", "data analyst",
                 "analyste data", "sql developer", "reporting engineer", "analytics reporting",
                 "reporting analyst")
LOW_ROLE = ("back-?end developer", "front[- ]?end", "full[- ]?stack", "software engineer",
            "d[ée]veloppeur web", "java developer", "c# developer", r"\.net developer",
            "mobile developer")
FIT_JUNIOR = JUNIOR_PATTERNS + ("0[ -]?[àa-][ -]?2 ans", "0[ -]?2 years", "première expérience",
                                "premiere experience", "first experience", "formation possible",
                                "reconversion")
RISK_WORDS = SENIOR_WORDS + ("manager", "10+ years", "10 ans", "minimum 5", "minimum cinq")
FRIENDLY_CONTRACT = ("cdi", "cdd", "alternance", "stage", "internship", "apprenticeship", "graduate")
FREELANCE_CONTRACT = ("freelance", "ind[ée]pendant", "contractor", "mission")

# Score bands.
RELEVANCE_BUCKETS = ((80, "high_match"), (60, "good_match"), (40, "weak_match"))
RELEVANCE_FLOOR_BUCKET = "low_match"
FIT_BANDS = ((80, "strong_match"), (65, "good_match"), (50, "possible_match"), (35, "weak_match"))
FIT_FLOOR_BAND = "low_priority"
FIT_BAND_VALUES = ("strong_match", "good_match", "possible_match", "weak_match", "low_priority")
PRIORITIES = ("apply_now", "good_candidate", "stretch_opportunity", "learning_signal", "low_priority")

# Candidate-fit explanation sentences, by application priority.
PRIORITY_SENTENCES = {
    "apply_now": "Strong candidate fit: target Data Engineering role with good skill, seniority and practical-context alignment",
    "good_candidate": "Good candidate fit: useful role and skill alignment, but manual review is recommended",
    "stretch_opportunity": "Stretch opportunity: relevant signal exists, but seniority or growth-skill gaps require caution",
    "learning_signal": "Learning signal: not the best application target now, but useful for tracking demanded growth skills",
    "low_priority": "Low priority for the current candidate profile",
}

# Display labels of the shortlist codes.
PRIORITY_LABELS = {
    "apply_now": "Apply now",
    "good_candidate": "Good candidate",
    "stretch_opportunity": "Stretch opportunity",
    "learning_signal": "Learning signal",
    "low_priority": "Low priority",
}
BAND_LABELS = {
    "strong_match": "Strong match",
    "good_match": "Good match",
    "possible_match": "Possible match",
    "weak_match": "Weak match",
    "low_priority": "Low priority",
}

# Category of each growth skill in the missing-skills mart (others are `other`).
GROWTH_SKILL_CATEGORY = {
    "spark": "big_data",
    "snowflake": "warehouse",
    "bigquery": "warehouse",
    "azure": "cloud",
    "gcp": "cloud",
}

# Relevance and learning thresholds of the marts.
SKILL_MATCH_POINTS, SKILL_MATCH_CAP = 8, 45
RELEVANT_MIN = 60
HIGH_MATCH_MIN = 80
LEARN_NEXT_MIN = 5
IMPORTANT_MIN = 2

# Freshness ladder.
STALE_AFTER_DAYS = 7
WARNING_AFTER_HOURS = 48

# Ingestion: record containers, id and URL fields, scope parameters and paging limits.
RECORD_CONTAINERS = {FT: ("resultats", "results", "offres"), AZ: ("results", "jobs", "data")}
ID_FIELDS = {FT: ("id", "identifiant", "source_job_id"), AZ: ("id", "source_job_id")}
KEYWORD_PARAM = {FT: "motsCles", AZ: "what"}
LOCATION_PARAMS = {FT: ("commune", "departement", "lieu"), AZ: ("where",)}
PAGING_PARAMS = {FT: ("range", "page", "pageNumber", "pageSize"),
                 AZ: ("page", "results_per_page", "page_number", "page_size")}
FT_MAX_PAGE_SIZE = 150
FT_MAX_START = 1000
FT_MAX_END = 1149
AZ_MAX_PAGE_SIZE = 50
ERROR_TEXT_LIMIT = 2000
FAILURE_TEXT_LIMIT = 500
REDACTED_HEADERS = ("authorization", "proxy-authorization", "cookie", "set-cookie")

"""Rule vocabularies, weights and thresholds.

Every matching and scoring rule of the library reads its word lists from here, so a team can
retarget the harvest or the scores by editing configuration instead of code. The values below
define the results of the classifiers and checks; change them only on purpose.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# ---------------------------------------------------------------------------------------------
# Harvest: title cleaning, splitting and filtering
# ---------------------------------------------------------------------------------------------

# Navigation words and phrases deleted from titles wherever they stand as whole words.
TITLE_NAV_WORDS = [
    "privacy", "about", "press", "blog", "partners", "pricing", "docs", "support",
    "events", "resources", "login", "apply now", "read more",
]

# Place words: mark a label segment as a location, and force a detail page on the generic path.
PLACE_WORDS = [
    "remote", "hybrid", "usa", "united states", "uk", "germany", "india", "london",
    "new york", "singapore", "berlin", "bengaluru",
]

# Role words: a posting title must hold one of them as a whole word.
ROLE_WORDS = [
    "engineer", "developer", "manager", "director", "architect", "scientist", "analyst",
    "product", "sre", "intern", "specialist", "consultant", "lead", "staff", "principal",
]

# Harvest-time topic patterns; each one found in title + description scores 3.
HARVEST_TOPIC_PATTERNS = [
    r"\bdata engineer\b", r"\betl\b", r"\bintegrat", r"\bconnector", r"\bpipeline\b",
    r"\bsnowflake\b", r"\bdatabricks\b", r"\bobservab", r"\bgovernance\b", r"\bcatalog\b",
    r"\blineage\b", r"\bmetadata\b", r"\bdata quality\b", r"\bdata mesh\b", r"\bvector\b",
    r"\bembedding\b", r"\brag\b", r"\bllm\b",
]
HARVEST_TOPIC_POINTS = 3
# One extra point when the company contains the first word and the text the second.
HARVEST_COMPANY_BONUS = ("oracle", "autonomous")
HARVEST_KEEP_SCORE = 2

# Product titles matching one of these are non-technical and dropped.
NON_TECH_PRODUCT_PATTERNS = [
    r"product\s+marketing", r"product\s+marketer", r"product\s+g?tm", r"product\s+operations",
    r"product\s+ops", r"product\s+design(er)?", r"product\s+growth", r"product\s+strategy",
    r"product\s+enablement", r"product\s+commercial", r"marketing\s+product",
]

# A product title survives a detail page only if its description has one of these.
PRODUCT_TECH_KEYWORDS = [
    "etl", "pipeline", "connector", "integration", "api", "sdk", "snowflake", "databricks",
    "warehouse", "lakehouse", "airflow", "spark", "bigquery", "postgres", "mysql",
    "orchestration", "kafka", "kubernetes", "observability",
]

# ---------------------------------------------------------------------------------------------
# Harvest: generic-path anchors, frames and detail pages
# ---------------------------------------------------------------------------------------------

# An anchor whose link or text contains one of these is navigation, not a job.
ANCHOR_NAV_WORDS = [
    "about", "privacy", "press", "events", "product", "resources", "download", "company", "blog",
]
# An anchor whose link contains one of these points at an applicant-tracking system.
ANCHOR_ATS_MARKERS = [
    "lever.co", "greenhouse", "myworkdayjobs", "ashby", "bamboohr", "smartrecruiters",
    "jobvite", "/jobs/", "/job/",
]
# An iframe whose src contains one of these (case-sensitive) is followed one hop deep.
FRAME_ATS_NAMES = ["greenhouse", "lever", "myworkday", "bamboohr", "ashby", "jobvite"]
# A generic candidate whose link contains one of these always gets its detail page.
DETAIL_ATS_MARKERS = [
    "/job/", "/jobs/", "greenhouse", "lever.co", "ashby", "bamboohr", "myworkdayjobs",
    "gr8people", "welcometothejungle",
]
# Card selectors of the generic path, and where a card keeps its location.
CARD_SELECTORS = [
    "[data-job]", ".job", ".job-listing", ".job-card", ".opening", ".position", ".posting",
    ".role", ".job-row",
]
CARD_LOCATION_SELECTORS = [".location", ".job-location", ".posting-location", ".job_meta_location"]
CARD_LOCATION_ATTRIBUTES = ["data-location", "data-geo", "aria-label", "title"]
JOB_TITLE_SELECTOR = "[data-automation-id='jobTitle']"

# Detail pages: the first selector with text gives the location, the first match the description.
DETAIL_LOCATION_SELECTORS = [
    "span.location", ".job-location", ".location", "[data-test='job-location']",
    ".posting-location", ".job_meta_location", ".location--name",
]
DETAIL_DESCRIPTION_SELECTORS = [
    ".job-description", "#job-description", ".description",
    "[data-automation-id='jobPostingDescription']", ".content", "article", "main",
]

# Field limits of a posting.
TITLE_MAX_CHARS = 240
DESCRIPTION_MAX_CHARS = 4000
DETAIL_BUDGET = 12000
WORKDAY_PAGE_SIZE = 20
SEARCH_FEED_MAX_PAGES = 10

# ---------------------------------------------------------------------------------------------
# Classifiers
# ---------------------------------------------------------------------------------------------

# Seniority: the first level with one of its substrings in the lower-cased title wins.
SENIORITY_LEVELS = [
    ("Director+", ["chief ", "cto", "vp ", "director", "head of"]),
    ("Principal/Staff", ["principal", "distinguished", "staff "]),
    ("Senior", ["senior", "sr.", "lead "]),
    ("Manager", ["manager", "mgr"]),
    ("Mid", ["mid ", "associate", " ii"]),
    ("Entry", ["junior", "jr.", "entry"]),
    ("Intern", ["intern", "internship", "werkstudent"]),
]
SENIORITY_DEFAULT = "Unknown"

# Job function: AI/ML & Vector by whole word, then the others by substring, in this order.
FUNCTION_AI_TERMS = [
    "machine learning", "ml engineer", "ml infra", "mlops", "llm", "large language",
    "ai engineer", "ai researcher", "ai scientist", "generative", "gen ai", "rag", "vector",
    "embedding", "semantic search", "similarity", "recommendation engine", "deep learning",
    "nlp", "computer vision", "model training", "model serving", "data scientist",
    "research scientist", "applied scientist",
]
FUNCTION_AI_LABEL = "AI/ML & Vector"
FUNCTION_SUBSTRINGS = [
    ("Engineering", ["engineer", "developer", "devops", "sre", "software", "architect"]),
    ("Data/Analytics", ["data", "analyt"]),
    ("Product", ["product"]),
    ("Sales", ["sales", "account", "revenue"]),
    ("Marketing", ["marketing"]),
    ("People/HR", ["hr", "talent", "recruit", "people"]),
    ("Operations", ["ops", "support", "customer"]),
]
FUNCTION_DEFAULT = "Other"

# Company groups: the first group with a member name inside the lower-cased company wins.
COMPANY_GROUPS = [
    ("Data Intelligence", ["collibra", "informatica", "atlan", "alation", "datagalaxy",
                           "pentaho", "data.world", "solidatus"]),
    ("Data Observability", ["acceldata", "anomalo", "bigeye", "monte carlo", "sifflet",
                            "decube", "metaplane"]),
    ("ETL/Connectors", ["fivetran", "airbyte", "talend", "matillion", "snaplogic", "boomi",
                        "syniti", "precisely", "informatica"]),
    ("Warehouse/Processing", ["snowflake", "databricks", "amazon", "redshift", "bigquery",
                              "teradata", "vertica", "exasol", "firebolt", "influxdata",
                              "yellowbrick"]),
    ("Monitoring/Platforms", ["datadog", "splunk", "new relic"]),
    ("Vector DB / AI Storage", ["pinecone", "weaviate", "qdrant", "zilliz", "milvus",
                                "chromadb", "chroma"]),
]
COMPANY_GROUP_DEFAULT = "Other"

# Product focus: every label with one of its substrings in the lower-cased text, in this order.
PRODUCT_FOCUS = [
    ("Data Quality", ["data quality", "accuracy", "data testing", "data validation"]),
    ("Data Observability", ["observability", "monitor", "anomaly", "alert", "telemetry"]),
    ("Data Governance", ["governance", "catalog", "glossary", "lineage", "metadata"]),
    ("ETL/Integration", ["etl", "integrat", "replicat", "pipeline", "sync", "connector"]),
    ("Streaming / Real-time", ["stream", "kafka", "real-time", "flink"]),
    ("ML/AI infra", ["ml", "machine learning", "mlops", "model", "llm", "ai", "rag"]),
    ("Platform / Infra", ["sre", "infra", "platform", "kubernetes", "aws", "gcp", "azure"]),
    ("Vector / Embedding", ["vector", "embedding", "similarity search", "faiss", "ann", "rag",
                            "retrieval", "semantic search", "pinecone", "weaviate", "qdrant",
                            "milvus", "chroma"]),
]
PRODUCT_FOCUS_DEFAULT = "Other"

# Skills: alias -> canonical skill, in dictionary order (multi-word aliases are appended in it).
SKILL_ALIASES = {
    "python": "PYTHON", "python3": "PYTHON",
    "sql": "SQL", "tsql": "SQL",
    "postgres": "POSTGRES", "postgresql": "POSTGRES",
    "aws": "AWS", "gcp": "GCP", "azure": "AZURE",
    "spark": "SPARK", "kafka": "KAFKA",
    "dbt": "DBT", "airflow": "AIRFLOW",
    "etl": "ETL", "elt": "ELT",
    "java": "JAVA", "scala": "SCALA",
    "go": "GO", "rust": "RUST",
    "javascript": "JAVASCRIPT", "js": "JAVASCRIPT",
    "hive": "HIVE",
    "snowflake": "SNOWFLAKE",
    "redshift": "REDSHIFT",
    "bigquery": "BIGQUERY",
    "databricks": "DATABRICKS",
    "observability": "OBSERVABILITY",
    "data quality": "DATA_QUALITY",
    "dataops": "DATAOPS",
    "governance": "GOVERNANCE",
    "lineage": "LINEAGE",
    "metadata": "METADATA",
    "ml": "ML", "ai": "AI",
    "streaming": "STREAMING",
    "prometheus": "PROMETHEUS",
    "grafana": "GRAFANA",
    "kubernetes": "KUBERNETES",
    "docker": "DOCKER",
    "terraform": "TERRAFORM",
    "vector": "VECTOR",
    "embedding": "EMBEDDING",
    "rag": "RAG",
    "llm": "LLM",
    "faiss": "FAISS",
    "pinecone": "PINECONE",
    "weaviate": "WEAVIATE",
    "qdrant": "QDRANT",
    "milvus": "MILVUS",
    "chromadb": "CHROMADB",
    "langchain": "LANGCHAIN",
    "semantic search": "SEMANTIC_SEARCH",
    "mlops": "MLOPS",
    "pytorch": "PYTORCH",
    "tensorflow": "TENSORFLOW",
    "hugging face": "HUGGINGFACE",
    "transformers": "TRANSFORMERS",
}
# Skill tokens: word-bounded runs of ASCII letters, digits and + # . - /, stripped of these ends.
SKILL_TOKEN_PATTERN = r"\b([A-Za-z0-9+#.\-/]{1,40})\b"
SKILL_TOKEN_STRIP = ".+-() "
MAX_SKILLS = 15

# Trend signals: substring patterns on the lower-cased text and their weights.
TREND_SIGNALS = [
    (r"ai|ml|llm|gpt|rag|mlops", 2.0),
    (r"stream|kafka|real-time|flink", 1.5),
    (r"observab|monitor|anomal", 1.5),
    (r"governance|catalog|lineage", 1.0),
]
TREND_SENIOR_LEVELS = ["Senior", "Principal/Staff", "Director+"]
TREND_SENIOR_WEIGHT = 1.0
TREND_CAP = 10.0


@dataclass(frozen=True)
class TargetMarket:
    """The market the relevancy score measures fit against.

    ``company_name`` is the scoring company's own name: when set, its appearance in a
    description counts as one more signal phrase.
    """

    skills: tuple = (
        "ETL", "DBT", "SQL", "AWS", "AZURE", "GCP", "SNOWFLAKE", "DATABRICKS", "POSTGRES",
        "STREAMING", "KAFKA", "RUST", "GO", "GOVERNANCE", "OBSERVABILITY", "LINEAGE",
        "DATA_QUALITY", "INTEGRATION", "VECTOR", "EMBEDDING", "RAG", "LLM", "FAISS",
        "PINECONE", "WEAVIATE", "QDRANT", "MILVUS", "SEMANTIC_SEARCH", "MLOPS",
    )
    focus_labels: tuple = (
        "ETL/Integration", "Data Governance", "Data Observability", "Streaming / Real-time",
        "Vector / Embedding",
    )
    countries: tuple = (
        "united states", "germany", "india", "uk", "singapore", "canada", "australia",
    )
    seniority_weights: dict = field(default_factory=lambda: {
        "Director+": 1.0, "Principal/Staff": 0.9, "Senior": 0.7, "Manager": 0.6, "Mid": 0.4,
        "Entry": 0.2, "Intern": 0.05, "Unknown": 0.1,
    })
    seniority_default_weight: float = 0.1
    ai_skills: tuple = ("AI", "ML", "MLOPS")
    signal_phrases: tuple = (
        "data integration", "etl", "pipeline", "connector", "data quality", "governance",
        "observability",
    )
    company_name: str | None = None
    skill_weight: float = 4.0
    focus_weight: float = 6.0
    country_weight: float = 2.0
    seniority_weight: float = 1.0
    ai_weight: float = 2.5
    signal_weight: float = 3.0
    max_signals: int = 3
    high_relevancy: float = 8.5

    @property
    def phrases(self) -> tuple:
        if self.company_name:
            return self.signal_phrases + (self.company_name.lower(),)
        return self.signal_phrases


DEFAULT_MARKET = TargetMarket()

# ---------------------------------------------------------------------------------------------
# Data-quality checks of exported files
# ---------------------------------------------------------------------------------------------

# Titles matching one of these (ignoring case) are navigation or junk.
GARBAGE_TITLE_PATTERNS = [
    r"create alert", r"sign in", r"sign up", r"privacy", r"about", r"dashboard", r"download",
    r"our story", r"diversity", r"blog", r"learn [a-z]+", r"developer portal", r"career hub",
    r"press", r"resources", r"webinar", r"podcast", r"newsletter", r"^careers$", r"^jobs$",
]
# A link with one of these words whose title names none of the role substrings is spam.
SPAM_LINK_WORDS = [
    "about-us", "about", "life-at", "culture", "diversity", "learning-and-development", "guide",
    "resources", "events", "blog", "use-case", "product", "download", "press",
]
SPAM_TITLE_ROLES = ["engineer", "manager", "analyst", "data", "product", "sales"]

# Columns an exported file must carry (the focus token list is optional).
REQUIRED_EXPORT_COLUMNS = [
    "company", "title", "link", "location", "posted_date", "age_days", "function", "seniority",
    "skills_in_title", "company_group", "product_focus", "primary_skill", "extracted_skills",
    "relevancy", "trend_score", "first_seen", "last_seen",
]
# Text values the validator reads as missing.
NULL_TOKENS = ["N/A", "NA", "null", "NaN"]

MAX_DUPLICATE_RATE_PCT = 5.0
MAX_GARBAGE_RATE_PCT = 2.0
MAX_MISSING_LOCATION_PCT = 40.0
MAX_MISSING_DATE_PCT = 65.0
MAX_UNKNOWN_SENIORITY_PCT = 40.0
DEFAULT_COMPANY_CAP = 300
TOP_COMPANIES = 10
TOP_COMPANY_FLAG = 240
GARBAGE_SAMPLE_SIZE = 5

# Column names of the CSV files, in file order.
SNAPSHOT_CSV_COLUMNS = [
    "company", "title", "link", "location", "posted_date", "age_days", "seniority",
    "description", "first_seen", "last_seen",
]
ENRICHED_CSV_COLUMNS = [
    "company", "title", "link", "location", "posted_date", "age_days", "function", "seniority",
    "title_skills", "company_group", "product_focus", "focus_labels", "primary_skill", "skills",
    "relevancy", "trend_score", "first_seen", "last_seen",
]

"""jobintel: job-posting intelligence on Spark.

Captured career pages and job-board feeds become de-duplicated postings with first- and
last-seen dates; postings are classified by seniority, function, skills and product focus,
scored against a target market, and checked by data-quality rules.
"""

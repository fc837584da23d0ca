"""Declared schemas and value lists of the lending tables.

Every raw table is read with an explicit ``StructType`` so a drifted file
fails loudly (or is cast) instead of silently changing types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Listed spellings of the category columns, in the order the lending book uses.
GENDERS = ["Male", "Female", "Other"]
MARITAL_STATUSES = ["Single", "Married", "Divorced", "Widowed"]
EDUCATION_LEVELS = ["High School", "Bachelor", "Master", "PhD", "Other"]
EMPLOYMENT_TYPES = ["Salaried", "Self-Employed", "Business", "Freelance", "Unemployed"]
LOAN_TYPES = ["Personal", "Home", "Auto", "Education", "Business", "Credit Card", "Gold"]
LOAN_STATUSES = ["Pending", "Approved", "Rejected", "Disbursed", "Active", "Closed", "Written-Off"]
RISK_GRADES = ["A", "B", "C", "D", "E", "F"]
PAYMENT_METHODS = ["Auto-Debit", "UPI", "NEFT", "Cash", "Cheque", "Other"]
# Education levels accepted on a scoring request (the application form's list).
REQUEST_EDUCATION_LEVELS = ["Below Secondary", "Secondary", "Higher Secondary", "Bachelor", "Master", "PhD"]

# Category columns of each raw table and their listed values.
CATEGORY_COLUMNS = {
    "borrowers": {
        "gender": GENDERS,
        "marital_status": MARITAL_STATUSES,
        "education": EDUCATION_LEVELS,
        "employment_type": EMPLOYMENT_TYPES,
    },
    "bureau_reports": {},
    "loan_applications": {
        "loan_type": LOAN_TYPES,
        "status": LOAN_STATUSES,
        "risk_grade": RISK_GRADES,
    },
    "repayment_history": {
        "payment_method": PAYMENT_METHODS,
    },
}


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


LONG, INT, STR, BOOL, DATE = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType(), T.DateType()
TS = T.TimestampNTZType()


def dec(p, s):
    return T.DecimalType(p, s)


BORROWERS = T.StructType([
    _f("customer_id", LONG), _f("age", INT), _f("gender", STR), _f("marital_status", STR),
    _f("dependents", INT), _f("education", STR), _f("employment_type", STR),
    _f("years_employed", dec(4, 1)), _f("annual_income", dec(12, 2)), _f("monthly_income", dec(10, 2)),
    _f("city_tier", INT), _f("state", STR), _f("phone_verified", BOOL), _f("email_verified", BOOL),
    _f("created_at", TS), _f("updated_at", TS),
])

BUREAU_REPORTS = T.StructType([
    _f("credit_id", LONG), _f("customer_id", LONG), _f("credit_score", INT),
    _f("total_accounts", INT), _f("active_accounts", INT), _f("closed_accounts", INT),
    _f("overdue_30_count", INT), _f("overdue_60_count", INT), _f("overdue_90_count", INT),
    _f("total_credit_limit", dec(12, 2)), _f("current_balance", dec(12, 2)),
    _f("credit_utilization", dec(5, 4)), _f("enquiries_last_6m", INT), _f("enquiries_last_12m", INT),
    _f("credit_history_length_months", INT), _f("bureau_pull_date", DATE), _f("created_at", TS),
])

LOAN_APPLICATIONS = T.StructType([
    _f("loan_id", LONG), _f("customer_id", LONG), _f("loan_amount", dec(12, 2)),
    _f("loan_term_months", INT), _f("interest_rate", dec(5, 2)), _f("emi_amount", dec(10, 2)),
    _f("loan_type", STR), _f("loan_purpose", STR), _f("is_secured", BOOL), _f("is_default", BOOL),
    _f("collateral_value", dec(12, 2)), _f("dti_ratio", dec(5, 4)), _f("ltv_ratio", dec(5, 4)),
    _f("application_date", DATE), _f("approval_date", DATE), _f("disbursement_date", DATE),
    _f("status", STR), _f("risk_grade", STR), _f("created_at", TS),
])

REPAYMENT_HISTORY = T.StructType([
    _f("repayment_id", LONG), _f("loan_id", LONG), _f("customer_id", LONG),
    _f("installment_number", INT), _f("due_date", DATE), _f("payment_date", DATE),
    _f("amount_due", dec(10, 2)), _f("amount_paid", dec(10, 2)), _f("days_past_due", INT),
    _f("is_late", BOOL), _f("is_partial", BOOL), _f("outstanding_balance", dec(12, 2)),
    _f("principal_component", dec(10, 2)), _f("interest_component", dec(10, 2)),
    _f("payment_method", STR), _f("created_at", TS),
])

REQUEST_FIELDS = [
    "age", "gender", "education", "marital_status", "dependents", "employment_type",
    "employment_years", "annual_income", "credit_score", "credit_utilization", "existing_loans",
    "loan_type", "loan_amount", "loan_term_months", "interest_rate",
]

SCORE_REQUESTS = T.StructType(
    [_f("application_id", LONG), _f("received_at", TS), _f("ingested_at", TS), _f("channel", STR)]
    + [_f(name, STR) for name in REQUEST_FIELDS]
)

MODEL_VERSIONS = T.StructType([
    _f("version", STR), _f("model_name", STR), _f("created_at", TS),
    _f("metrics", T.MapType(STR, T.DoubleType())), _f("params", T.MapType(STR, STR)),
    _f("optimal_threshold", T.DoubleType()), _f("feature_count", INT), _f("file_size_bytes", LONG),
    _f("feature_importance", T.ArrayType(T.StructType([_f("feature", STR), _f("importance", T.DoubleType())]))),
    _f("description", STR),
])

MODEL_TREES = T.StructType([
    _f("node_id", LONG), _f("tree", INT), _f("position", INT), _f("feature", STR), _f("threshold", T.DoubleType()),
    _f("null_left", BOOL), _f("cover", LONG), _f("leaf_value", T.DoubleType()),
])

SCHEMAS = {
    "borrowers": BORROWERS,
    "bureau_reports": BUREAU_REPORTS,
    "loan_applications": LOAN_APPLICATIONS,
    "repayment_history": REPAYMENT_HISTORY,
    "score_requests": SCORE_REQUESTS,
    "model_versions": MODEL_VERSIONS,
    "model_trees": MODEL_TREES,
}

# First column of each table: its row key.
KEYS = {
    "borrowers": "customer_id",
    "bureau_reports": "credit_id",
    "loan_applications": "loan_id",
    "repayment_history": "repayment_id",
    "score_requests": "application_id",
    "model_versions": "version",
    "model_trees": "node_id",
}

LENDING_TABLES = ["borrowers", "bureau_reports", "loan_applications", "repayment_history"]

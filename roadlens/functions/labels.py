"""Code labels the reports compare against.

Labels are compared exactly: case and spaces matter, and ``NA``/``UNKNOWN`` are strings, not NULL.
"""

# Gender and injury codes of a person row.
MALE = "MALE"
FEMALE = "FEMALE"
KILLED = "KILLED"

# Airbag code of a person whose airbag did not deploy.
AIRBAG_NOT_DEPLOYED = "NOT DEPLOYED"

# Body style counted as a motorcycle (other spellings are separate styles).
MOTORCYCLE = "MOTORCYCLE"

# Person type of the driver of a unit.
DRIVER = "DRIVER"

# Hit-and-run flag value.
HIT_AND_RUN = "Y"

# Licence types that count as licensed (note the final dot of the commercial one).
LICENSED_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")

# Contributing-factor codes that mean alcohol.
ALCOHOL_FACTORS = ("HAD BEEN DRINKING", "UNDER INFLUENCE - ALCOHOL")

# The three contributing-factor columns of a unit.
FACTOR_COLUMNS = ("contrib_factr_1_id", "contrib_factr_2_id", "contrib_factr_p1_id")

# Damage-scale columns of a unit, the threshold label and the labels the threshold ignores.
DAMAGE_COLUMNS = ("veh_dmag_scl_1_id", "veh_dmag_scl_2_id")
DAMAGE_THRESHOLD = "DAMAGED 4"
DAMAGE_EXCLUDED = ("INVALID VALUE", "NA", "NO DAMAGE")

# Proof-of-financial-responsibility codes that mean liability insurance.
LIABILITY_INSURANCE = ("PROOF OF LIABILITY INSURANCE", "LIABILITY INSURANCE POLICY")

# Text searched for in the upper-cased charge.
SPEED = "SPEED"

# Placeholder labels each report leaves out.
MAKE_PLACEHOLDERS_FATAL = ("NA",)
MAKE_PLACEHOLDERS_RANKED = ("NA", "UNKNOWN")
STATE_PLACEHOLDERS = ("NA", "Unknown")
ETHNICITY_PLACEHOLDERS = ("NA", "UNKNOWN")
BODY_STYLE_PLACEHOLDERS = ("NA", "UNKNOWN", "OTHER  (EXPLAIN IN NARRATIVE)", "NOT REPORTED")

# Step statuses of the status table.
STARTED = "started"
COMPLETED = "completed"
FAILED = "failed"
STATUSES = (STARTED, COMPLETED, FAILED)

"""Default hunter and location parameters for the jobs."""

FIRST_NAME, LAST_NAME = "Ilvane", "Torquessith"
FULL_NAME = f"{FIRST_NAME} {LAST_NAME}"
CITY_NAME, COUNTRY_CODE = "Velmorath", "XA"
OTHER_CITY_NAME = "Tessukai"

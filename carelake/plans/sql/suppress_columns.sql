-- Photo and biometric identifier left out.
SELECT * EXCLUDE (photo, biometric_id) FROM ehr_patients

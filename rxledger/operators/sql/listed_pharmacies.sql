-- Distinct pharmacy ids of the directory.
SELECT DISTINCT npi FROM pharmacy_directory

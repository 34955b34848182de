-- Distinct (chain, npi) pairs of the directory.
SELECT DISTINCT chain, npi FROM pharmacy_directory

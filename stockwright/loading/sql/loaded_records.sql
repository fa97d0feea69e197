-- uses: screened_records
-- The records, accepted or not, of the files that the live and history builds read.
SELECT * FROM screened_records
WHERE chosen AND (company = 'MAIN'
    OR company IN ('ALDER', 'BIRCH', 'CEDAR') AND feed IN ('Items', 'ILE', 'ValueEntry'))

SELECT * FROM $readmission_gaps

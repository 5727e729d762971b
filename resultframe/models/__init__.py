"""Models trained on the archive: subject difficulty, grade and result imputation, failure risk and student profiles."""

"""The four report tables (results, grades, marks, raw) in their compact and detailed layouts."""

SELECT * FROM shift_summary

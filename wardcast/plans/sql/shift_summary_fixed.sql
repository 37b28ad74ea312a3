SELECT * FROM fixed_shifts

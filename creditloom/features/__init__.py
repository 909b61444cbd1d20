"""Risk targets and features for loan applications, the loan tape and credit lines."""

"""End-to-end compositions of the operators, one per reconciliation job."""

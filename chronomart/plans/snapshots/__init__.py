"""Plans that maintain the employee and supplier SCD Type 2 history tables."""

"""Entity resolution for companies recorded under more than one supplier id."""

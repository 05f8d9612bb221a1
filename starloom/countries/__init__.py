"""Country entity resolution across the epidemic and happiness feeds."""

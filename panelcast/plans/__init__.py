"""Jobs built from the operators: cleaning, the monthly panel, models and the stage runner."""

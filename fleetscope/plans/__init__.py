"""Views, questions, checks and jobs built from the operators."""

"""The hospital billing model, its checks and its reports, composed from the operators."""

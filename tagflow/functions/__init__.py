"""tagflow.functions"""

SELECT model_name, ap_success, ap_failure FROM compare_models

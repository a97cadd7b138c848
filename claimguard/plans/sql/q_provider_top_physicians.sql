-- uses stages
SELECT Provider, AttendingPhysician_Most_Frequent, OperatingPhysician_Most_Frequent, OtherPhysician_Most_Frequent FROM provider_features

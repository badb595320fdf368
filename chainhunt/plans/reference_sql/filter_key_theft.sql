SELECT * FROM process_events
WHERE contains(command_line, 'MachineKey') OR contains(command_line, 'ValidationKey') OR contains(command_line, 'DecryptionKey')
   OR (process_name = 'powershell.exe' AND command_line LIKE '%aspnet_regiis%')
